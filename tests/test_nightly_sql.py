"""Every query that has DuckDB statement gives the same rows as DuckDB on the test tables."""

import pytest

from shelfwise.plans import nightly, reports
from tests.support import assert_same, duck

CASES = {
    "top_customers": (nightly.run_top_customers, reports.TOP_CUSTOMERS_SQL, True),
    "genre_popularity": (nightly.run_genre_popularity, reports.GENRE_POPULARITY_SQL, True),
    "city_breakdown": (nightly.run_city_breakdown, reports.CITY_BREAKDOWN_SQL, True),
    "highest_rated_books": (nightly.run_highest_rated_books, reports.HIGHEST_RATED_BOOKS_SQL, True),
    "cleaning_summary": (nightly.run_cleaning_summary, nightly.CLEANING_SUMMARY_SQL, False),
    "extract_row_counts": (nightly.run_extract_row_counts, nightly.EXTRACT_ROW_COUNTS_SQL, False),
    "missing_price_audit": (nightly.run_missing_price_audit, nightly.MISSING_PRICE_AUDIT_SQL, False),
    "drop_missing_price": (nightly.run_drop_missing_price, nightly.DROP_MISSING_PRICE_SQL, False),
    "invalid_ratings": (nightly.run_invalid_ratings, nightly.INVALID_RATINGS_SQL, False),
    "valid_ratings": (nightly.run_valid_ratings, nightly.VALID_RATINGS_SQL, False),
    "orphan_orders": (nightly.run_orphan_orders, nightly.ORPHAN_ORDERS_SQL, False),
    "known_customer_orders": (nightly.run_known_customer_orders,
                              nightly.KNOWN_CUSTOMER_ORDERS_SQL, False),
    "unpriced_book_orders": (nightly.run_unpriced_book_orders,
                             nightly.UNPRICED_BOOK_ORDERS_SQL, False),
    "reject_quarantine": (nightly.run_reject_quarantine, nightly.REJECT_QUARANTINE_SQL, False),
    "date_parse_audit": (nightly.run_date_parse_audit, nightly.DATE_PARSE_AUDIT_SQL, False),
    "clean_and_enrich": (nightly.run_clean_and_enrich, nightly.CLEAN_AND_ENRICH_SQL, False),
    "order_preview": (nightly.run_order_preview, nightly.ORDER_PREVIEW_SQL, True),
    "end_to_end_job": (nightly.run_end_to_end_job, reports.STACKED_REPORTS_SQL, False),
    "report_suite": (nightly.run_report_suite, reports.STACKED_REPORTS_SQL, False),
    "stored_table_sql": (nightly.run_stored_table_sql, nightly.STATUS_TOTALS_SQL, False),
    "incremental_order_load": (nightly.run_incremental_order_load,
                               nightly.INCREMENTAL_ORDER_LOAD_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf_mid, name):
    run, sql, ordered = CASES[name]
    assert_same(run(spark, sf_mid), duck(sf_mid, sql), ordered=ordered)
