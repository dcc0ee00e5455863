"""Small invented exports for rule tests; every name, email and id is made up."""

from __future__ import annotations

import os

from shelfwise.sources.exports import EXPORT_FILES, RAW_COLUMNS, Exports

CUSTOMERS = [
    ("C1", "Ada Brook", "ada@shop.test", "Port Alder", "2023-01-05"),
    ("C2", "Bo Chen", "N/A", "Eastholm", "2023-02-01"),
    ("C3", "Cy Dunn", "cy@shop.test", None, "NA"),
    ("C4", "Di Eze", "di@shop.test", "Eastholm", "2023-03-01"),
    ("C4", "Di Eze", "di@shop.test", "Eastholm", "2023-03-01"),   # listed twice
    ("C5", "Ed Fox", "ed@shop.test", "Port Alder", "2023-04-01"),  # never orders
]
BOOKS = [
    ("B1", "Dune", "Frank H", "Sci-Fi", "10.00", "400"),
    ("B2", "Emma", "Jane A", "Classic", "0.00", "300"),            # zero price kept
    ("B3", "Gone", "Gil F", "Thriller", "NULL", "250"),            # unpriced
    ("B4", "Dune", "Frank H", "Sci-Fi", "12.50", "N/A"),           # shared title
    ("B4", "Dune", "Frank H", "Sci-Fi", "12.50", "N/A"),           # listed twice
    ("B5", "Hush", None, None, "7.5", ""),                          # null genre
]
ORDERS = [
    ("O1", "C1", "B1", "2", "2024-01-01", "Delivered"),
    ("O2", "C1", "B4", "1", "2024-01-02", "Delivered"),
    ("O3", "C2", "B1", "1", "2024-01-02", "delivered"),            # other case
    ("O4", "C4", "B2", "3", "2024-01-03", "Returned"),
    ("O5", "C9", "B1", "1", "2024-02-30", "Delivered"),            # orphan, bad date
    ("O6", None, "B1", "1", "2024-01-04", "Delivered"),            # null customer
    ("O7", "C2", "B3", "1", "2024-01-05", "Delivered"),            # unpriced book
    ("O8", "C2", "B9", "1", "2024-01-05", "Delivered"),            # unknown book
    ("O9", "C3", "B5", None, "2024-01-06", "Delivered"),           # missing quantity
    (None, "C3", "B5", "2", "2024-01-06", "Delivered"),            # null order id
    ("O1", "C1", "B1", "2", "2024-01-01", "Delivered"),            # sent twice
]
REVIEWS = [
    ("R1", "C1", "B1", "4", "2024-02-01"),
    ("R2", "C2", "B1", "4", "2024-02-02"),
    ("R3", "C3", "B1", "4", "2024-02-03"),
    ("R4", "C4", "B1", "5", "2024-02-04"),
    ("R5", "C1", "B4", "4.5", "2024-02-05"),
    ("R6", "C2", "B4", "1", "2024-02-06"),
    ("R7", "C3", "B2", "0", "15/03/2024"),                         # out of range, bad date
    ("R8", "C4", "B2", "5.1", "2024-02-08"),                       # out of range
    ("R9", "C5", "B2", "NaN", "2024-02-09"),                       # missing
    ("R10", "C5", "B5", "5", None),
]


def frames(spark, customers=CUSTOMERS, books=BOOKS, orders=ORDERS, reviews=REVIEWS):
    def df(rows, table):
        cols = RAW_COLUMNS[table]
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return {"customers": df(customers, "customers"), "books": df(books, "books"),
            "orders": df(orders, "orders"), "reviews": df(reviews, "reviews")}


def write_exports(spark, folder, **tables) -> str:
    """Write invented exports as Parquet files named like the shop's exports."""
    for table, frame in frames(spark, **tables).items():
        frame.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{EXPORT_FILES[table]}.parquet"))
    return folder


def exports(spark, **tables) -> Exports:
    return Exports(**frames(spark, **tables))
