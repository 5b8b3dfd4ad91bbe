"""Results do not depend on the session time zone: feed times are UTC."""

import pytest

from oddsbook.plans import dashboard, ingest, reports
from tests.oracle import assert_same_rows

CASES = [
    (ingest.ingest_events, ingest.INGEST_EVENTS_SQL),
    (ingest.ingest_market_instances, ingest.INGEST_MARKET_INSTANCES_SQL),
    (reports.rate_bars_per_minute, reports.RATE_BARS_PER_MINUTE_SQL),
    (reports.daily_tick_volume, reports.DAILY_TICK_VOLUME_SQL),
    (reports.settled_profit_by_month, reports.SETTLED_PROFIT_BY_MONTH_SQL),
    (dashboard.peak_captions, dashboard.PEAK_CAPTIONS_SQL),
]


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_zone(new_york, odd_dir, job, sql):
    assert_same_rows(job(new_york, odd_dir), odd_dir, sql)
