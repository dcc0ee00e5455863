"""Operators checked against brute-force Python on small invented rows."""

import itertools
import os
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F
from shelfwise.operators.ranking import grouped_median, ntile_from_position, with_position
from shelfwise.plans import nightly
from shelfwise.sources.csv import read_typed_books_csv
from tests import builders


def test_positions_follow_the_total_order(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(7)
    order = [F.col("v").desc(), F.col("g").asc_nulls_first(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_position(df, order).collect()}
    key = sorted(data, key=lambda t: (-t[1], t[0] is not None, t[0] or "", t[2]))
    assert got == {t[2]: i + 1 for i, t in enumerate(key)}


def test_ntile_matches_sql_rule(spark):
    for total in (1, 4, 5, 7, 13, 101):
        df = spark.range(1, total + 1).select(
            ntile_from_position(F.col("id"), F.lit(total), 5).alias("t"))
        got = [r["t"] for r in df.orderBy(F.monotonically_increasing_id()).collect()]
        q, r = divmod(total, 5)
        sizes = [q + 1 if i < r else q for i in range(5)]
        want = [i + 1 for i, s in enumerate(sizes) for _ in range(s)]
        assert got == want


def test_grouped_median_is_exact(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["x", "y", "z", None]), rnd.choice([None, rnd.uniform(0, 50)]))
            for _ in range(400)] + [("solo", 3.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    want = {}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9


def test_csv_binds_by_header_and_nulls_tokens(spark, scratch):
    path = os.path.join(scratch, "books.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('extra,price,book_id,title,pages,genre,author\n')
        fh.write('x,17.9,B1,"Tea, ""iced""",NA,Sci-Fi,Ann\n')
        fh.write('y,N/A,B2, padded ,300,,None\n')
        fh.write('z,0,B3,Émile,12,null,Bo\n')
    got = {r["book_id"]: r for r in read_typed_books_csv(spark, path).collect()}
    assert got["B1"]["title"] == 'Tea, "iced"' and str(got["B1"]["price"]) == "17.90"
    assert got["B1"]["pages"] is None
    assert got["B2"]["price"] is None and got["B2"]["title"] == " padded "
    assert got["B2"]["author"] is None and got["B2"]["genre"] is None
    assert str(got["B3"]["price"]) == "0.00" and got["B3"]["genre"] is None


def test_day_loads_replace_only_their_day(spark, scratch):
    t = nightly.clean_exports(builders.exports(spark))
    table = os.path.join(scratch, "orders_by_day")
    orders = t.orders
    days = [r[0] for r in orders.select("order_date").distinct().collect()]
    for d in reversed(days):  # any order, one day per load
        nightly.load_order_days(orders.where(F.col("order_date") == d), table)
    nightly.load_order_days(orders.where(F.col("order_date") == days[0]), table)  # reload
    got = sorted((r[0], r[1]) for r in nightly.stored_day_totals(spark, table).collect())
    want = sorted((r[0], r[1]) for r in orders.groupBy("order_date").count().collect())
    assert got == want
    nightly.load_order_days(orders.where("false"), table, [days[0]])  # the day has no lines any more
    got = sorted((r[0], r[1]) for r in nightly.stored_day_totals(spark, table).collect())
    assert got == [w for w in want if w[0] != days[0]]


def test_book_similarity_candidates_match_self_join(spark, sf_mid):
    from shelfwise.plans import catalogue
    from shelfwise.plans.nightly import cleaned
    from tests.support import assert_same, duck
    sql = catalogue.BOOK_SIMILARITY_SQL.replace("WHERE p.dot / (na.norm * nb.norm) >= 0.5", "")
    got = catalogue.book_similarity(cleaned(spark, sf_mid)[1].reviews, min_cosine=0.0)
    assert_same(got, duck(sf_mid, sql))


def test_book_similarity_finds_planted_pairs(spark):
    from shelfwise.plans import catalogue
    # Made-up ratings: B1 and B2 are rated alike by the same five readers; B3 is rated
    # by three of them in the opposite way and by many others.
    rows = []
    for i, r in enumerate([5, 4, 5, 3, 4]):
        rows += [(f"C{i}", "B1", float(r)), (f"C{i}", "B2", float(r))]
    rows += [(f"C{i}", "B3", 6.0 - r) for i, r in enumerate([5, 4, 5])]
    rows += [(f"X{i}", "B3", 5.0) for i in range(30)]
    df = spark.createDataFrame(rows, "customer_id string, book_id string, rating double")
    got = [tuple(r) for r in catalogue.book_similarity(df).collect()]
    assert len(got) == 1 and got[0][:3] == ("B1", "B2", 5) and abs(got[0][3] - 1.0) < 1e-12
