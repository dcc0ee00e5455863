"""Cleaning rules, enrichment and the four reports on invented rows."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning as rules
from shelfwise.plans import nightly, reports
from shelfwise.sources import warehouse
from shelfwise.sources.exports import read_exports
from tests import builders


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_missing_tokens_become_null_in_text_and_numbers(spark):
    books = builders.frames(spark)["books"]
    typed = rules.typed_books(books)
    b5 = typed.where(F.col("book_id") == "B5").first()
    assert b5["pages"] is None and b5["genre"] is None
    assert typed.where(F.col("book_id") == "B3").first()["price"] is None


def test_junk_price_fails_instead_of_dropping(spark):
    books = builders.BOOKS + [("B6", "Oops", "X", "Poetry", "abc", "10")]
    with pytest.raises(Exception, match="not a valid decimal"):
        rules.priced_books(builders.frames(spark, books=books)["books"]).collect()


def test_price_rule_keeps_zero_and_partitions_the_catalogue(spark):
    books = builders.frames(spark)["books"]
    kept = rules.priced_books(books)
    assert {r["book_id"] for r in kept.collect()} == {"B1", "B2", "B4", "B5"}
    assert kept.count() + rules.unpriced_books(books).count() == books.count()


def test_rating_rule_three_way_split(spark):
    reviews = builders.frames(spark)["reviews"]
    valid = {r["review_id"] for r in rules.valid_reviews(reviews).collect()}
    bad = {r["review_id"] for r in rules.out_of_range_reviews(reviews).collect()}
    missing = {r["review_id"] for r in rules.missing_rating_reviews(reviews).collect()}
    assert bad == {"R7", "R8"} and missing == {"R9"}
    assert valid | bad | missing == {r[0] for r in builders.REVIEWS}
    assert not (valid & bad) and not (valid & missing)


def test_customer_rule_null_and_unknown_are_orphans(spark):
    f = builders.frames(spark)
    orphans = rows(rules.orphan_orders(f["orders"], f["customers"]), "order_id")
    known = rules.known_customer_orders(f["orders"], f["customers"])
    assert orphans == [("O5",), ("O6",)]
    assert known.count() + len(orphans) == f["orders"].count()
    # C4 is listed twice but its line is kept once
    assert known.where(F.col("order_id") == "O4").count() == 1


def test_unpriced_and_unknown_books_are_reported(spark):
    f = builders.frames(spark)
    got = rows(rules.unpriced_book_orders(f["orders"], f["customers"], f["books"]),
               "order_id", "reason")
    assert got == [("O7", "unpriced_book"), ("O8", "unknown_book")]


def test_enrichment_pairs_lines_with_every_priced_copy(spark):
    e = builders.exports(spark)
    enriched = nightly.clean_exports(e).orders
    # O2 names B4, listed twice: two rows
    assert enriched.where(F.col("order_id") == "O2").count() == 2
    # O1 was sent twice: two rows
    assert enriched.where(F.col("order_id") == "O1").count() == 2
    o9 = enriched.where(F.col("order_id") == "O9").first()
    assert o9["quantity"] is None and o9["revenue"] is None
    assert enriched.columns == list(nightly.ENRICHED_COLUMNS)


def test_bad_date_on_kept_row_fails_but_not_on_orphan(spark):
    e = builders.exports(spark)
    nightly.validate_dates(e)  # O5 (orphan) and R7 (rejected) have bad dates
    orders = builders.ORDERS + [("O10", "C1", "B1", "1", "2024-13-01", "Delivered")]
    with pytest.raises(rules.UnloadableDates, match="O10"):
        nightly.validate_dates(builders.exports(spark, orders=orders))


def test_bad_date_fails_before_anything_is_written(spark, scratch):
    orders = builders.ORDERS + [("O10", "C1", "B1", "1", "2024-13-01", "Delivered")]
    src = builders.write_exports(spark, os.path.join(scratch, "in"), orders=orders)
    dest = os.path.join(scratch, "wh")
    with pytest.raises(rules.UnloadableDates):
        nightly.store_clean_tables(read_exports(spark, src), dest)
    assert not os.path.exists(dest)


def test_store_refuses_overlapping_destination(spark, scratch):
    src = builders.write_exports(spark, os.path.join(scratch, "in"))
    with pytest.raises(ValueError, match="overlaps"):
        nightly.store_clean_tables(read_exports(spark, src), os.path.join(src, "clean"))
    with pytest.raises(ValueError, match="overlaps"):
        nightly.store_clean_tables(read_exports(spark, src), scratch)


def test_store_twice_replaces_and_matches_one_run(spark, scratch):
    src = builders.write_exports(spark, os.path.join(scratch, "in"))
    dest = os.path.join(scratch, "wh")
    ex = read_exports(spark, src)
    nightly.store_clean_tables(ex, dest)
    once = rows(nightly.stored_table_stats(spark, dest), "table_name", "row_count", "column_count")
    nightly.store_clean_tables(ex, dest)
    twice = rows(nightly.stored_table_stats(spark, dest), "table_name", "row_count", "column_count")
    assert once == twice
    assert dict((t, n) for t, n, _ in once) == {"customers": 6, "books": 5, "orders": 8,
                                                 "reviews": 7}


def test_half_written_table_is_refused(spark, scratch):
    dest = os.path.join(scratch, "wh")
    (spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(os.path.join(dest, "orders")))
    with pytest.raises(RuntimeError, match="incomplete"):
        warehouse.read_table(spark, dest, "orders")


def test_reports_on_invented_rows(spark):
    t = nightly.clean_exports(builders.exports(spark))
    top = [tuple(r) for r in reports.top_customers(t.orders, t.customers).collect()]
    # C1: O1 twice (2 x 10.00) x2 + O2 (12.50) x2 rows; 'delivered' of C2 does not count
    assert top[0] == ("Ada Brook", 65.0, 4)
    assert "Bo Chen" not in [r[0] for r in top]
    genres = {r["genre"]: (r["nbr_orders"], r["total_revenue"])
              for r in reports.genre_popularity(t.orders, t.books).collect()}
    # O1 (sent twice) and O3 on B1; O2 on B4, listed twice, counts four times
    assert genres["Sci-Fi"] == (2 + 1 + 4, 2 * 2 * 10.0 + 10.0 + 4 * 12.5)
    assert None in genres  # B5's null genre is one group
    cities = {r["city"]: (r["unique_customers"], r["total_revenue"])
              for r in reports.city_breakdown(t.orders, t.customers).collect()}
    # C4 listed twice: revenue counted twice (0.00 here), one distinct customer
    assert cities["Eastholm"][0] == 2
    assert "Port Alder" in cities and cities["Port Alder"][0] == 1  # C5 never ordered
    rated = [tuple(r) for r in reports.highest_rated_books(t.books, t.reviews).collect()]
    # B1: 4,4,4,5 -> 4.25 -> 4.3; B4 (listed twice): 4.5, 1 doubled -> 4 ratings, mean 2.75
    assert rated == [("Dune", 4.3, 4), ("Dune", 2.8, 4)]


def test_top_k_ties_go_to_lower_customer_id(spark):
    customers = [(f"C{i}", f"N{i}", None, "X", None) for i in range(1, 8)]
    orders = [(f"O{i}", f"C{i}", "B1", "1", "2024-01-01", "Delivered") for i in range(7, 0, -1)]
    t = nightly.clean_exports(builders.exports(spark, customers=customers, orders=orders))
    names = [r[0] for r in reports.top_customers(t.orders, t.customers).collect()]
    assert names == ["N1", "N2", "N3", "N4", "N5"]


def test_null_order_id_adds_revenue_not_orders(spark):
    t = nightly.clean_exports(builders.exports(spark))
    g = {r["genre"]: r for r in reports.genre_popularity(t.orders, t.books).collect()}
    # B5 lines: O9 (no quantity) and a null order id with quantity 2 at 7.50
    assert g[None]["nbr_orders"] == 1 and g[None]["total_revenue"] == 15.0


def test_cleaning_summary_law(spark):
    s = dict((r[0], r[1]) for r in nightly.cleaning_summary(builders.exports(spark)).collect())
    assert s["reviews_stored"] + s["reviews_out_of_range"] + s["reviews_null_rating"] \
        == s["reviews_read"]
    # O7 (unpriced) and O8 (unknown book) drop at the catalogue join; O2 doubles
    assert s["orders_valid_customer"] == 9 and s["orders_loaded"] == 8
    assert s["customers_read"] == s["customers_stored"] == 6


def test_bad_date_on_a_kept_line_stops_dated_reports(spark, scratch):
    from shelfwise.plans import customers, sales
    line = lambda customer: ("O90", customer, "B1", "1", "2024-13-01", "Delivered")
    good = builders.write_exports(spark, scratch + "/good", orders=builders.ORDERS + [line("C9")])
    assert sales.run_daily_revenue(spark, good).count() > 0
    bad = builders.write_exports(spark, scratch + "/bad", orders=builders.ORDERS + [line("C1")])
    for run in (sales.run_daily_revenue, sales.run_monthly_genre_revenue, customers.run_customer_first_order):
        with pytest.raises(rules.UnloadableDates):
            run(spark, bad)


def test_junk_quantity_matters_only_on_known_customers_lines(spark):
    def total(customer):
        orders = builders.ORDERS + [("O91", customer, "B1", "two", "2024-01-01", "Delivered")]
        t = nightly.clean_exports(builders.exports(spark, orders=orders))
        return t.orders.agg(F.sum("revenue")).first()[0]
    assert total("C9") > 0
    with pytest.raises(Exception, match="not a valid bigint"):
        total("C1")


@pytest.mark.parametrize("text", ["4d", "nan", "inf", "four"])
def test_ratings_must_look_like_numbers(spark, text):
    reviews = builders.REVIEWS + [("R90", "C1", "B1", text, "2024-02-01")]
    with pytest.raises(Exception, match="not a valid double"):
        rules.valid_reviews(builders.frames(spark, reviews=reviews)["reviews"]).collect()


def test_overlap_sees_through_spellings(spark):
    here = os.getcwd()
    same = [("/data/x/../in", "/data/in"), ("in", f"file://{here}/in/day"), ("hdfs://a/x/../in", "hdfs://a/in"),
            ("s3://shop/in", "s3a://shop/in/day"), ("hdfs://a/in", "hdfs://a:8020/in"), ("/", "/data")]
    assert all(warehouse.overlaps(spark, a, b) and warehouse.overlaps(spark, b, a) for a, b in same)
    assert not any(warehouse.overlaps(spark, a, b) for a, b in [
        ("/data/in", "/data/input"), ("hdfs://a/in", "hdfs://b/in"), ("/data/in", "hdfs://a/data/in")])


def test_overlap_knows_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "hdfs://nn:8020")
    try:
        assert warehouse.overlaps(spark, "/data/in", "hdfs://nn:8020/data/in/day")
        assert not warehouse.overlaps(spark, "/data/in", "file:///data/in")
        with pytest.raises(ValueError, match="overlaps"):
            warehouse.refuse_overlap(spark, "/data", ["hdfs://nn/data/in"])
    finally:
        settings.set("fs.defaultFS", before)


def test_samples_do_not_depend_on_the_storage_layout(spark):
    from shelfwise.plans.estimates import stratified_sample
    rows_ = [(str(i % 300), "a" if i % 2 else None) for i in range(3000)]
    df = spark.createDataFrame(rows_, "id string, kind string")
    samples = [sorted(map(tuple, stratified_sample(df.repartition(n), "kind", 0.3, 5).collect()), key=repr) for n in (1, 7)]
    assert samples[0] == samples[1] and 700 < len(samples[0]) < 1100
