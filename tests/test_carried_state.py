"""Late views and repeated readings over several micro-batches give the rows of one batch, and old state goes."""

from eventide.plans import pages, sensors
from eventide.plans.common import topic_rows
from eventide.sources.topics import LOG_ORDER
from tests.compare import assert_same_rows


def test_late_views_over_daily_batches(spark, sf001):
    assert_same_rows(pages.page_views_late_data(spark, sf001, batch_bytes=1), sf001, pages.PAGE_VIEWS_LATE_DATA_SQL)


def test_repeated_readings_over_daily_batches(spark, sf001):
    assert_same_rows(sensors.sensor_dedup_user_counts(spark, sf001, batch_bytes=1), sf001, sensors.SENSOR_DEDUP_USER_COUNTS_SQL)


def test_closed_minutes_and_old_keys_are_forgotten(spark, sf001):
    views = pages.timed_views(topic_rows(spark, sf001, "page_events", keep=LOG_ORDER)).orderBy(*LOG_ORDER).limit(3000)
    first = pages.count_on_time(views.where("log_time < '2026-05-06'"), None).cache()
    second = pages.count_on_time(views.where("log_time >= '2026-05-06'"), first)
    carried = second.where("not changed").agg({"window_end": "min", "*": "count"}).first()
    assert first.count() > 100 * (carried[1] + 1)
    seen = sensors.count_first_seen(sensors.readings(spark, sf001)).where("event_time is not null")
    assert seen.where("event_time <= latest - interval 5 seconds").isEmpty() and 0 < seen.count() < 200
