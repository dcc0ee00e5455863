"""Day and month boundaries are UTC whatever the session time zone."""

import pytest

from shelfwise.plans import fulfilment
from shelfwise.sources.exports import read_feed
from tests.support import assert_same, duck


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_feed_days_and_months_are_utc(pacific, sf_small):
    events = read_feed(pacific, sf_small, "order_events")
    assert_same(fulfilment.daily_status_counts(events),
                duck(sf_small, fulfilment.DAILY_STATUS_COUNTS_SQL))
    assert_same(fulfilment.fulfilment_times(events), duck(sf_small, fulfilment.FULFILMENT_TIMES_SQL))
    assert_same(fulfilment.order_status_as_of(events),
                duck(sf_small, fulfilment.ORDER_STATUS_AS_OF_SQL))
