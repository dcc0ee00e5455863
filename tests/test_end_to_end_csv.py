"""The whole nightly job from CSV exports, run twice on the same folder."""

import os

from shelfwise.plans import nightly
from shelfwise.sources.exports import EXPORT_FILES, read_exports
from tests import builders


def _write_csv(spark, folder):
    for table, frame in builders.frames(spark).items():
        (frame.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, f"{EXPORT_FILES[table]}.csv")))
    return folder


def test_csv_job_twice_equals_parquet_job(spark, scratch):
    csv_dir = _write_csv(spark, os.path.join(scratch, "csv"))
    pq_dir = builders.write_exports(spark, os.path.join(scratch, "pq"))
    dest = os.path.join(scratch, "warehouse")
    first = sorted(tuple(r) for r in nightly.end_to_end_job(
        spark, read_exports(spark, csv_dir, fmt="csv"), dest).collect())
    second = sorted(tuple(r) for r in nightly.end_to_end_job(
        spark, read_exports(spark, csv_dir, fmt="csv"), dest).collect())
    from_parquet = sorted(tuple(r) for r in nightly.end_to_end_job(
        spark, read_exports(spark, pq_dir), os.path.join(scratch, "wh2")).collect())
    assert first == second == from_parquet
    stats = {r["table_name"]: r["row_count"] for r in nightly.stored_table_stats(spark, dest).collect()}
    assert stats == {"customers": 6, "books": 5, "orders": 8, "reviews": 7}
    reports = {r[0] for r in first}
    assert reports == {"top_customers", "genre_popularity", "city_breakdown", "highest_rated_books"}
