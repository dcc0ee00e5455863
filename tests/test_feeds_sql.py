"""Feed-based jobs give the same rows as their DuckDB statement."""

import pytest

from shelfwise.plans import changes, fulfilment
from tests.support import assert_same, duck


def _daily(spark, sf):
    from shelfwise.sources.exports import read_feed
    return fulfilment.daily_status_counts(read_feed(spark, sf, "order_events"))


CASES = {
    "order_status_upsert": (fulfilment.run_order_status_upsert, fulfilment.ORDER_STATUS_UPSERT_SQL),
    "order_status_as_of": (fulfilment.run_order_status_as_of, fulfilment.ORDER_STATUS_AS_OF_SQL),
    "status_transition_counts": (fulfilment.run_status_transition_counts,
                                 fulfilment.STATUS_TRANSITION_COUNTS_SQL),
    "fulfilment_times": (fulfilment.run_fulfilment_times, fulfilment.FULFILMENT_TIMES_SQL),
    "status_feed_mismatch": (fulfilment.run_status_feed_mismatch,
                             fulfilment.STATUS_FEED_MISMATCH_SQL),
    "late_event_quarantine": (fulfilment.run_late_event_quarantine,
                              fulfilment.LATE_EVENT_QUARANTINE_SQL),
    "order_lead_time_by_genre": (fulfilment.run_order_lead_time_by_genre, fulfilment.ORDER_LEAD_TIME_BY_GENRE_SQL),
    "daily_status_counts": (_daily, fulfilment.DAILY_STATUS_COUNTS_SQL),
    "shopper_upsert": (changes.run_shopper_upsert, changes.SHOPPER_UPSERT_SQL),
    "shopper_history": (changes.run_shopper_history, changes.SHOPPER_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf_mid, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_mid), duck(sf_mid, sql))
