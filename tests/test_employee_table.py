"""The employee table at any instant, from the log alone, from a changelog, and from the history."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import employees
from eventide.plans.common import topic_rows
from eventide.sources.topics import LOG_ORDER
from eventide.streaming import runtime
from eventide.streaming.replay import replay

INSTANTS = ["2026-05-04 00:00:00", "2026-05-06 00:00:00", employees.SNAPSHOT_AS_OF, "2026-05-20 00:00:00"]


@pytest.fixture(scope="module")
def changelog(spark, sf001, tmp_path_factory):
    """A changelog with a batch for each of the log's first days."""
    path = str(tmp_path_factory.mktemp("employees"))
    rows = topic_rows(spark, sf001, "employee_data", keep=LOG_ORDER).where("log_time < '2026-05-09'")
    stream = lambda s: runtime.start_changelog(employees.latest_fields(s["rows"]), f"{path}/log", f"{path}/ckpt", available_now=False)
    replay({"rows": (rows, "log_time")}, stream, batch_bytes=1)
    return f"{path}/log"


@pytest.mark.parametrize("as_of", INSTANTS)
def test_snapshots_agree(spark, sf001, changelog, as_of):
    plain = employees.employee_table_snapshot(spark, sf001, as_of).collect()
    assert sorted(plain, key=str) == sorted(employees.employee_table_snapshot(spark, sf001, as_of, changelog).collect(), key=str)
    instant = employees.utc_instant(as_of)
    then = employees.employee_history(spark, sf001).where((F.col("valid_from") < instant) & (F.col("valid_to").isNull() | (F.col("valid_to") >= instant)))
    assert sorted(map(tuple, then.drop("valid_from", "valid_to").collect()), key=str) == sorted((tuple(r)[:5] for r in plain), key=str)


def test_only_the_rest_of_the_log_is_read(spark, sf001, changelog):
    batches = runtime.read_changelog(spark, changelog)
    used, offsets = employees.covered_until(batches, employees.utc_instant(employees.SNAPSHOT_AS_OF))
    assert 1 < used.select("batch_id").distinct().count() < batches.select("batch_id").distinct().count() and len(offsets) > 1
    plan = employees.employee_table_snapshot(spark, sf001, changelog=changelog)._jdf.queryExecution().optimizedPlan().toString()
    assert all(f"> {offset}" in plan for offset in offsets.values())
