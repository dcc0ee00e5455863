"""Data-quality reports give the same rows as their DuckDB statement."""

import pytest

from shelfwise.plans import quality
from tests.support import assert_same, duck

CASES = {
    "dedupe_order_lines": (quality.run_dedupe_order_lines, quality.DEDUPE_ORDER_LINES_SQL),
    "conflicting_order_ids": (quality.run_conflicting_order_ids, quality.CONFLICTING_ORDER_IDS_SQL),
    "duplicate_customers_by_email": (quality.run_duplicate_customers_by_email,
                                     quality.DUPLICATE_CUSTOMERS_BY_EMAIL_SQL),
    "email_validity_audit": (quality.run_email_validity_audit, quality.EMAIL_VALIDITY_AUDIT_SQL),
    "city_normalization": (quality.run_city_normalization, quality.CITY_NORMALIZATION_SQL),
    "column_profile": (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    "genre_normalization": (quality.run_genre_normalization, quality.GENRE_NORMALIZATION_SQL),
    "canonical_city_breakdown": (quality.run_canonical_city_breakdown,
                                 quality.CANONICAL_CITY_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf_mid, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_mid), duck(sf_mid, sql))
