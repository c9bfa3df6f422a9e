"""Employee jobs: typed stream, latest-value table and snapshots, salary averages,
department enrichment, and the Protobuf form of the records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import protobuf
from eventide.functions.payloads import TOPIC_SCHEMAS, decode_json, encode_json, payload_text
from eventide.operators.aggregates import latest_by_key
from eventide.operators.joins import stream_join
from eventide.operators.windows import windowed
from eventide.plans.common import drain_append, drain_table, log_path, topic_rows
from eventide.session import scratch_path
from eventide.sinks.writers import write_topic
from eventide.sources.topics import LOG_ORDER, read_topic, stream_topic
from eventide.streaming import runtime
from eventide.plans.reference import decoded_topic

TOPIC = "employee_data"
PROTO_TOPIC = "employee_proto"
FIELDS = ["emp_id", "employee_name", "department", "state", "salary", "age", "bonus", "ts", "new"]
EXPORT_TOPIC = "dept_avg_salary"
# Default instant of the table snapshot.
SNAPSHOT_AS_OF = "2026-05-07 12:00:00"


def employee_typed_stream(spark: SparkSession, data_dir: str, name: str = "employees") -> DataFrame:
    """Declare the decoded employee topic as a named stream, select it with SQL,
    and land the selection."""
    topic_rows(spark, data_dir, TOPIC, stream=True).createOrReplaceTempView(name)
    selected = spark.sql(f"SELECT {', '.join(f'`{c}`' for c in FIELDS)} FROM `{name}`")
    return drain_append(spark, selected, f"{name}-stream")


def latest_employees(rows: DataFrame) -> DataFrame:
    """Per employee, each field's latest non-null value in log order."""
    keyed = rows.where(F.col("emp_id").isNotNull())
    return latest_by_key(keyed, ["emp_id"], FIELDS[1:], LOG_ORDER)


def latest_fields(rows: DataFrame) -> DataFrame:
    """Per employee, each field's latest non-null ``value`` and ``at``, the log position it came from."""
    position = F.struct(*LOG_ORDER)
    latest = [F.max_by(F.struct(F.col(c).alias("value"), position.alias("at")), F.when(F.col(c).isNotNull(), position)).alias(c)
              for c in FIELDS[1:]]
    return rows.where(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(*latest)


def field_values(fields: DataFrame) -> DataFrame:
    """The plain table of :func:`latest_fields`."""
    return fields.select("emp_id", *(F.col(c)["value"].alias(c) for c in FIELDS[1:]))


def maintain_table(messages: DataFrame, changelog: str, checkpoint: str) -> None:
    """Bring the changelog of the employee table up to date with a stream of decoded messages."""
    runtime.drain_to_changelog(latest_fields(messages), changelog, checkpoint)


def employee_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a changelog of the latest-value table; return its current table."""
    changelog = scratch_path(spark, "employee-latest-log")
    maintain_table(topic_rows(spark, data_dir, TOPIC, stream=True, keep=LOG_ORDER), changelog, scratch_path(spark, "employee-latest-ckpt"))
    return field_values(runtime.snapshot(runtime.read_changelog(spark, changelog), ["emp_id"]))


def utc_instant(text: str):
    """A 'yyyy-MM-dd HH:mm:ss' UTC wall-clock time as a timestamp literal, whatever
    the session time zone."""
    moment = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000 + moment.microsecond))


def covered_until(changelog: DataFrame, instant: Column) -> tuple[DataFrame, dict[int, int]]:
    """The batches of a changelog that hold nothing logged at or after an instant, and the
    greatest offset they have from each partition (as many numbers as the topic has partitions)."""
    places = changelog.select(runtime.BATCH_COLUMN, F.explode(F.array(*(F.col(c)["at"] for c in FIELDS[1:]))).alias("at"))
    later = places.where(F.col("at.log_time") >= instant).agg(F.min(runtime.BATCH_COLUMN)).first()[0]
    if later is not None:
        changelog, places = (df.where(F.col(runtime.BATCH_COLUMN) < later) for df in (changelog, places))
    offsets = places.where("at is not null").groupBy("at.partition_id").agg(F.max("at.offset_id").alias("offset_id"))
    return changelog, {r.partition_id: r.offset_id for r in offsets.collect()}


def employee_table_snapshot(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF,
                            changelog: str | None = None) -> DataFrame:
    """The latest-value table as of an instant: only messages logged before it count.

    With the path of a ``changelog`` that :func:`maintain_table` keeps, the table starts from its
    batches before the instant, and only messages beyond their offsets are read from the topic.
    A message that was read before changes nothing, since each value keeps its log position.
    """
    instant, rest, known = utc_instant(as_of), F.lit(True), None
    if changelog is not None:
        known, offsets = covered_until(runtime.read_changelog(spark, changelog), instant)
        for partition, offset in offsets.items():
            rest = rest & ((F.col("partition_id") != partition) | (F.col("offset_id") > offset))
    messages = read_topic(spark, log_path(data_dir), TOPIC).where((F.col("log_time") < instant) & rest)
    fields = latest_fields(decode_json(messages, TOPIC_SCHEMAS[TOPIC], keep=LOG_ORDER))
    if known is not None:
        fields = fields.unionByName(runtime.snapshot(known, ["emp_id"])).groupBy("emp_id").agg(
            *(F.max_by(c, F.col(c)["at"]).alias(c) for c in FIELDS[1:]))
    return field_values(fields)


def employee_versions(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Each version of each employee's ``fields``, with the log times at which it began and ended.

    A version holds the latest non-null value of each field so far. Of versions that begin at the
    same log time only the last counts, and neighbouring equal ones are one. Employees
    are handled one by one, so that one of them may have as many messages as a task can sort on disk.
    """
    so_far = Window.partitionBy("emp_id").orderBy(*LOG_ORDER)
    instants = Window.partitionBy("emp_id").orderBy("log_time")
    version = F.struct(*fields)
    seen = rows.where(F.col("emp_id").isNotNull()).select(
        "emp_id", "log_time", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in fields),
        F.lead("log_time").over(so_far).alias("next"))
    final = seen.where(F.col("next").isNull() | (F.col("next") > F.col("log_time")))
    begun = final.withColumn("before", F.lag(version).over(instants)).where(
        F.col("before").isNull() | ~version.eqNullSafe(F.col("before")))
    return begun.select("emp_id", *fields, F.col("log_time").alias("valid_from"), F.lead("log_time").over(instants).alias("valid_to"))


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each employee's name, department, state and salary, and when it was valid.

    At any instant, the rows begun before it and not ended before it are the table of :func:`employee_table_snapshot`."""
    return employee_versions(topic_rows(spark, data_dir, TOPIC, keep=LOG_ORDER), FIELDS[1:5])


def average_salary(rows: DataFrame) -> DataFrame:
    """Mean salary per department over every message (repeats count again)."""
    return rows.where(F.col("department").isNotNull()).groupBy("department") \
        .agg(F.avg("salary").alias("avg_salary"))


def dept_avg_salary_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the running average salary per department (update mode)."""
    stream = average_salary(topic_rows(spark, data_dir, TOPIC, stream=True))
    return drain_table(spark, stream, "dept-avg", ["department"])


def export_writer(log: str, topic: str = EXPORT_TOPIC, partitions: int = 3):
    """Micro-batch handler publishing each changed average as a message keyed by department."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_topic(batch, log, topic, "department", ["department", "avg_salary"],
                    partitions=partitions, batch_id=batch_id)
    return publish


def read_export(spark: SparkSession, log: str, topic: str = EXPORT_TOPIC) -> DataFrame:
    """Per key, the last message of the export topic, decoded."""
    msgs = read_topic(spark, log, topic)
    last = msgs.groupBy(payload_text("msg_key").alias("key")).agg(
        F.max_by("payload", F.struct("offset_id")).alias("payload"))
    return decode_json(last, "department string, avg_salary double", keep=["key"])


def dept_avg_salary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every update of the salary averages as keyed JSON, then read the topic back."""
    stream = average_salary(topic_rows(spark, data_dir, TOPIC, stream=True))
    log, ckpt = scratch_path(spark, "dept-avg-export"), scratch_path(spark, "dept-avg-export-ckpt")
    runtime.await_done(runtime.start_batches(stream, export_writer(log), ckpt, mode="update",
                                             available_now=True))
    return read_export(spark, log)


def salary_per_minute(rows: DataFrame) -> DataFrame:
    """Mean salary per department in one-minute windows of message time."""
    return windowed(rows.where(F.col("department").isNotNull()), "log_time", "1 minute",
                    keys=["department"], aggs=[F.avg("salary").alias("avg_salary")])


def dept_avg_salary_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the windowed averages (update mode, nothing dropped as late)."""
    stream = salary_per_minute(topic_rows(spark, data_dir, TOPIC, stream=True, keep=["log_time"]))
    return drain_table(spark, stream, "dept-minute", ["window_start", "window_end", "department"])


def department_locations(messages: DataFrame) -> DataFrame:
    """Metadata messages: department from the key, location from the JSON value."""
    keyed = messages.withColumn("department", payload_text("msg_key"))
    return decode_json(keyed, TOPIC_SCHEMAS["department_metadata"], keep=["department"])


def enrich_departments(employees: DataFrame, locations: DataFrame,
                       salt_buckets: int = 16) -> DataFrame:
    """Every pair of an employee message and a metadata message of the same department.

    A few departments hold all employees, so the join is salted: each
    metadata row is copied into ``salt_buckets`` buckets and each employee
    row goes to one bucket chosen by a hash of its fields. Each pair still
    meets exactly once, and one department's rows spread over that many tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in FIELDS]), F.lit(salt_buckets))
    salted_employees = employees.where(F.col("department").isNotNull()).withColumn("_salt", salt)
    salted_locations = locations.where(F.col("department").isNotNull()).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salt_buckets - 1).cast("bigint"))))
    joined = stream_join(salted_employees, salted_locations, ["department", "_salt"])
    return joined.select("emp_id", "employee_name", "department", "location", "state",
                         "salary", "age", "bonus")


def employee_dept_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two topics as streams with no time bound; land the pairs."""
    employees = topic_rows(spark, data_dir, TOPIC, stream=True)
    locations = department_locations(stream_topic(spark, log_path(data_dir), "department_metadata"))
    return drain_append(spark, enrich_departments(employees, locations), "dept-enrichment")


def employee_protobuf_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Protobuf employee topic into typed columns."""
    msgs = read_topic(spark, log_path(data_dir), PROTO_TOPIC)
    decode = protobuf.decoder(protobuf.EMPLOYEE_MESSAGE)
    return msgs.select(decode(F.col("payload")).alias("m")).select(
        *[F.col("m").getField(c).alias(c) for c in FIELDS])


def employee_protobuf_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON employee records encoded as Protobuf."""
    rows = topic_rows(spark, data_dir, TOPIC)
    return rows.select("emp_id", protobuf.encode(protobuf.EMPLOYEE_MESSAGE).alias("payload"))


def employee_payload_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per department to carry the records as compact JSON and as Protobuf."""
    rows = topic_rows(spark, data_dir, TOPIC)
    sized = rows.select(
        "department",
        F.octet_length(encode_json(FIELDS)).alias("json_bytes"),
        F.octet_length(protobuf.encode(protobuf.EMPLOYEE_MESSAGE)).alias("proto_bytes"))
    return sized.groupBy("department").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum(F.col("json_bytes").cast("bigint")).alias("json_bytes"),
        F.sum(F.col("proto_bytes").cast("bigint")).alias("proto_bytes"))


def employee_department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean current salary per department from the latest-value table."""
    table = latest_employees(topic_rows(spark, data_dir, TOPIC, keep=LOG_ORDER))
    return table.groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("salary").alias("avg_salary"))


_EMPLOYEES_LOGGED = decoded_topic(TOPIC, ("log_time", "partition_id", "offset_id"))


def _latest_sql(where: str) -> str:
    cols = ",\n  ".join(
        f"last({c} ORDER BY log_time, partition_id, offset_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in ['employee_name', 'department', 'state', 'salary', 'age', 'bonus', 'ts', '"new"'])
    return (f"SELECT emp_id,\n  {cols}\nFROM {_EMPLOYEES_LOGGED}\n"
            f"WHERE emp_id IS NOT NULL {where}\nGROUP BY emp_id")


# Reference SQL (DuckDB) of the decoded employee stream.
EMPLOYEE_TYPED_STREAM_SQL = f"SELECT * FROM {decoded_topic(TOPIC)}"

# Reference SQL (DuckDB) of the latest-value table.
EMPLOYEE_LATEST_TABLE_SQL = _latest_sql("")

# Reference SQL (DuckDB) of the table as of the default instant.
EMPLOYEE_TABLE_SNAPSHOT_SQL = _latest_sql(
    f"AND log_time < TIMESTAMPTZ '{SNAPSHOT_AS_OF}+00'")

# Reference SQL (DuckDB) of the employees' versions.
EMPLOYEE_HISTORY_SQL = f"""
WITH seen AS (
  SELECT emp_id, log_time, {", ".join(
    f"last_value({c} IGNORE NULLS) OVER so_far AS {c}" for c in FIELDS[1:5])},
    row_number() OVER (PARTITION BY emp_id, log_time ORDER BY partition_id DESC, offset_id DESC) AS r
  FROM {_EMPLOYEES_LOGGED} WHERE emp_id IS NOT NULL
  WINDOW so_far AS (PARTITION BY emp_id ORDER BY log_time, partition_id, offset_id)),
versions AS (
  SELECT *, row({", ".join(FIELDS[1:5])})::VARCHAR AS v, lag(v) OVER (PARTITION BY emp_id ORDER BY log_time) AS before
  FROM seen WHERE r = 1)
SELECT emp_id, {", ".join(FIELDS[1:5])}, log_time AS valid_from,
  lead(log_time) OVER (PARTITION BY emp_id ORDER BY log_time) AS valid_to
FROM versions WHERE before IS NULL OR v <> before
"""

# Reference SQL (DuckDB) of the running salary average.
DEPT_AVG_SALARY_RUNNING_SQL = f"""
SELECT department, avg(salary) AS avg_salary FROM {decoded_topic(TOPIC)}
WHERE department IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB) of the export topic read back.
DEPT_AVG_SALARY_EXPORT_SQL = f"""
SELECT department AS "key", department, avg_salary FROM ({DEPT_AVG_SALARY_RUNNING_SQL})
"""

# Reference SQL (DuckDB) of the per-minute salary average.
DEPT_AVG_SALARY_PER_MINUTE_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(log_time) / 60000000) AS BIGINT) * 60000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(log_time) / 60000000) AS BIGINT) * 60000000 + 60000000)
         AS window_end,
       department, avg(salary) AS avg_salary
FROM {decoded_topic(TOPIC, ("log_time",))}
WHERE department IS NOT NULL
GROUP BY ALL
"""

# Reference SQL (DuckDB) of the department enrichment.
EMPLOYEE_DEPT_ENRICHMENT_SQL = f"""
SELECT e.emp_id, e.employee_name, e.department, m.location, e.state, e.salary, e.age, e.bonus
FROM {decoded_topic(TOPIC)} AS e
JOIN (SELECT try(decode(msg_key)) AS department, location
      FROM {decoded_topic("department_metadata", ("msg_key",))}) AS m
  ON e.department = m.department
"""

# Reference SQL (DuckDB) of the headcount per department.
EMPLOYEE_DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT department, count(*) AS employees, avg(salary) AS avg_salary
FROM ({EMPLOYEE_LATEST_TABLE_SQL}) GROUP BY ALL
"""
