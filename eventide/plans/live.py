"""The streaming jobs as they run live: on a stream of messages, at a fixed interval, until stopped.

Messages come as envelopes from :func:`eventide.sources.topics.stream_kafka_topic` or
:func:`~eventide.sources.topics.stream_topic`. Jobs that need tables read them from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json
from eventide.operators import ml
from eventide.plans import clicks, employees, fraud, furniture, pages, payments, sales, security, web
from eventide.streaming import runtime
from eventide.tables import USER_PROFILES, read_table


@dataclass(frozen=True)
class LiveJob:
    """A topic, what to do with its decoded rows, what to emit of the result, and how often."""

    topic: str
    result: Callable[[DataFrame, str], DataFrame]
    mode: str = "append"
    every: str = "10 seconds"
    keep: tuple[str, ...] = ()


#: ``append`` jobs emit new rows, ``update`` jobs the rows that a micro-batch changed.
LIVE_JOBS = {
    "slow_responses": LiveJob(web.TOPIC, lambda rows, data_dir: web.slow_responses(rows)),
    "blocked_addresses": LiveJob(security.TOPIC, lambda rows, data_dir: security.blocked(
        rows, security.blocklist_entries(rows.sparkSession, data_dir))),
    "payment_bursts": LiveJob(payments.TOPIC, lambda rows, data_dir: payments.alerts(rows), "update"),
    "sales": LiveJob(sales.TOPIC, lambda rows, data_dir: sales.enrich_sales(rows), every="30 seconds"),
    "page_views": LiveJob(pages.TOPIC, lambda rows, data_dir: pages.views_per_window(pages.timed_views(rows), watermark="1 minute"), "update"),
    "enriched_clicks": LiveJob(clicks.TOPIC, lambda rows, data_dir: clicks.enriched_clicks(
        rows, read_table(rows.sparkSession, data_dir, USER_PROFILES))),
    "likely_fraud": LiveJob(fraud.TOPIC, lambda rows, data_dir: ml.flag(rows, ml.train(
        fraud.training_rows(rows.sparkSession, data_dir), ml.FRAUD_FEATURES, fraud.LABEL)).select("transaction_id", *ml.FRAUD_FEATURES, "prediction")),
    "average_prices": LiveJob(furniture.TOPIC, lambda rows, data_dir: furniture.average_price(rows), "update"),
    "average_salaries": LiveJob(employees.TOPIC, lambda rows, data_dir: employees.average_salary(rows), "update"),
    "salaries_per_minute": LiveJob(employees.TOPIC, lambda rows, data_dir: employees.salary_per_minute(rows), "update", keep=("log_time",)),
}


def live_result(name: str, messages: DataFrame, data_dir: str, continuous: bool = False) -> DataFrame:
    """The result of a job on a stream of messages, not yet started."""
    job = LIVE_JOBS[name]
    rows = decode_json(messages.where(messages.topic == job.topic), TOPIC_SCHEMAS[job.topic], keep=list(job.keep), barrier=not continuous)
    return job.result(rows, data_dir)


def start_live(name: str, messages: DataFrame, data_dir: str, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run a job into Parquet files (``append``) or a changelog (``update``); a restart goes on from ``checkpoint``."""
    job, result = LIVE_JOBS[name], live_result(name, messages, data_dir)
    if job.mode == "append":
        return runtime.start_files(result, out, checkpoint, query_name=name, every=every or job.every, available_now=False)
    return runtime.start_changelog(result, out, checkpoint, job.mode, query_name=name, every=every or job.every, available_now=False)


def watch_live(name: str, messages: DataFrame, data_dir: str, every: str | None = None, continuous: str | None = None,
               checkpoint: str | None = None) -> StreamingQuery:
    """Print a job's result on the console. ``continuous`` (an interval for checkpoints) answers
    within milliseconds, for jobs that only filter and project and for sources that can do it."""
    result = live_result(name, messages, data_dir, continuous=continuous is not None)
    return runtime.start_console(result, LIVE_JOBS[name].mode, every=None if continuous else every or LIVE_JOBS[name].every,
                                 continuous=continuous, checkpoint=checkpoint)
