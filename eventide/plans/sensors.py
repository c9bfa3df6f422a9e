"""Sensor reading jobs: event-time decoding of replayed files, label counts,
windowed counts, deduplication under a watermark, recovery after restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import from_epoch_millis, from_epoch_nanos
from eventide.operators.aggregates import count_by
from eventide.operators.filters import flag_like, not_null
from eventide.operators.ordered import exclusive_running_max
from eventide.operators.topk import tail
from eventide.operators.windows import latest_windows, windowed
from eventide.plans.common import drain_append, drain_table
from eventide.session import scratch_path
from eventide.sources.files import stream_table_file
from eventide.streaming import runtime
from eventide.streaming.replay import BATCH_BYTES, replay
from eventide.tables import SENSOR_READINGS, read_table, table_path

# Arrival order of the readings: the time a file line was written, then the reading's identity.
ARRIVAL_ORDER = ["arrival_time", "seq_index"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings as a bounded table."""
    return read_table(spark, data_dir, SENSOR_READINGS)


def reading_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The readings replayed as a file stream with the schema of a batch read; a micro-batch
    takes so many files, or else as many as a bounded number of bytes allows."""
    return stream_table_file(spark, table_path(data_dir, SENSOR_READINGS), files_per_trigger)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from the device clock in nanoseconds (column names are
    matched without regard to case, so ``Creation_Time`` works too)."""
    return df.withColumn("event_time", from_epoch_nanos(F.col("Creation_Time")))


def sensor_event_time_decode(spark: SparkSession, data_dir: str,
                             files_per_trigger: int = 1) -> DataFrame:
    """Replay the readings as a stream with event time and arrival time added."""
    stream = with_event_time(reading_stream(spark, data_dir, files_per_trigger)).withColumn(
        "arrival", from_epoch_millis(F.col("Arrival_Time")))
    return drain_append(spark, stream, "sensor-decode")


def sensor_activity_counts(spark: SparkSession, data_dir: str,
                           view: str = "activity_counts") -> DataFrame:
    """Running count per activity label, published as a SQL view that follows the stream."""
    stream = count_by(reading_stream(spark, data_dir), ["gt"])
    out, ckpt = scratch_path(spark, "activity-log"), scratch_path(spark, "activity-ckpt")
    runtime.await_done(runtime.start_published(stream, view, ["gt"], out, ckpt))
    return spark.sql(f"SELECT gt, `count` FROM `{view}`")


def stairs_readings(df: DataFrame) -> DataFrame:
    """Readings whose label contains 'stairs' (case-sensitive; SQL nulls drop out)."""
    flagged = flag_like(not_null(df, "gt"), "gt", "%stairs%", "stairs")
    return flagged.select("gt", "model", "arrival_time", "creation_time")


def sensor_stairs_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings labelled with a stairs activity."""
    return stairs_readings(readings(spark, data_dir))


def sensor_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading identity once, emitted in append mode as it is first seen."""
    stream = reading_stream(spark, data_dir).select("seq_index").dropDuplicates(["seq_index"])
    return drain_append(spark, stream, "sensor-distinct")


def window_counts(df: DataFrame, size: str, slide: str | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Readings per event-time window."""
    return windowed(with_event_time(df), "event_time", size, slide, watermark=watermark)


def sensor_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per ten-minute window."""
    return window_counts(readings(spark, data_dir), "10 minutes")


def sensor_sliding_counts(spark: SparkSession, data_dir: str,
                          watermark: str | None = None) -> DataFrame:
    """Readings per ten-minute window starting every five minutes.

    With a ``watermark`` the counts run as a stream in complete mode, which
    keeps every window, so the rows equal the bounded result.
    """
    if watermark is None:
        return window_counts(readings(spark, data_dir), "10 minutes", "5 minutes")
    stream = window_counts(reading_stream(spark, data_dir), "10 minutes", "5 minutes", watermark)
    return drain_table(spark, stream, "sensor-sliding", ["window_start", "window_end"],
                       mode="complete")


def sensor_latest_windows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` latest sliding windows with their counts, newest first."""
    return latest_windows(sensor_sliding_counts(spark, data_dir), n)


def count_first_seen(df: DataFrame, before: DataFrame | None = None, delay_s: int = 5) -> DataFrame:
    """Readings per user after one more micro-batch, without late ones and repeats of (user, event time).

    In arrival order, a row is late when its event time is at or before the greatest
    earlier event time minus ``delay_s``. A (user, event time) key is kept once, when its first
    row is not late; since the watermark only rises, that is when the event time beats the
    smallest watermark over the key's rows.

    The result has a row with ``count`` for each user and, for the next batch, a row for each key
    kept whose time the watermark has not passed; older keys can only come back late and
    are forgotten. ``before`` is the result of the batch before.
    """
    latest = before.agg(F.max("latest")).first()[0] if before is not None else None
    delay = F.expr(f"INTERVAL {delay_s} SECONDS")
    timed = with_event_time(df).select("user_code", "event_time", *ARRIVAL_ORDER)
    scanned = exclusive_running_max(timed, "event_time", ARRIVAL_ORDER, "prior_max") \
        .withColumn("prior_max", F.greatest("prior_max", F.lit(latest).cast("timestamp")))
    keys = scanned.groupBy("user_code", "event_time").agg(
        F.min("prior_max").alias("first_max"), F.bool_or(F.col("prior_max").isNull()).alias("is_first"))
    kept = keys.where(F.col("is_first") | (F.col("event_time") > F.col("first_max") - delay)).select("user_code", "event_time")
    now = scanned.agg(F.greatest(F.max("event_time"), F.lit(latest).cast("timestamp"))).first()[0]
    if before is not None:
        seen = before.where("event_time is not null").select(F.struct("user_code", "event_time").alias("key"))
        kept = kept.join(seen, F.struct("user_code", "event_time").eqNullSafe(F.col("key")), "left_anti")
    counts = kept.groupBy("user_code").agg(F.count(F.lit(1)).alias("count"))
    if before is not None:
        counts = counts.union(before.where("event_time is null").select("user_code", "count")) \
            .groupBy("user_code").agg(F.sum("count").alias("count"))
        kept = kept.union(before.where("event_time is not null").select("user_code", "event_time"))
    remembered = kept.where(F.col("event_time") > F.lit(now).cast("timestamp") - delay)
    return counts.unionByName(remembered, allowMissingColumns=True).withColumn("latest", F.lit(now).cast("timestamp")) \
        .select("user_code", "count", "event_time", "latest")


def sensor_dedup_user_counts(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Readings per user after deduplication under a five-second watermark.

    The readings are replayed in arrival order; each micro-batch writes the counts so far."""
    out, ckpt = scratch_path(spark, "first-seen"), scratch_path(spark, "first-seen-ckpt")
    rows = readings(spark, data_dir).withColumn("arrived", from_epoch_millis("arrival_time"))
    replay({"readings": (rows, "arrived")}, lambda streams: runtime.start_carrying(
        streams["readings"], count_first_seen, out, ckpt, available_now=False), batch_bytes)
    counts = runtime.read_changelog(spark, out).where("event_time is null")
    return runtime.snapshot(counts, ["user_code"]).select("user_code", "count")


def start_recoverable_counts(spark: SparkSession, source: DataFrame, out: str, checkpoint: str):
    """Per-label counts in complete mode with offsets and state in ``checkpoint``."""
    return runtime.start_changelog(count_by(source, ["gt"]), out, checkpoint, mode="complete",
                                   available_now=True)


def sensor_counts_state_recovery(spark: SparkSession, data_dir: str, restarts: int = 1) -> DataFrame:
    """Label counts from a stream read ten files at a time, stopped and resumed
    from its checkpoint; the state carries the counts across restarts."""
    out, ckpt = scratch_path(spark, "recovery-log"), scratch_path(spark, "recovery-ckpt")
    source = reading_stream(spark, data_dir, files_per_trigger=10)
    runtime.init_changelog(spark, out, count_by(source, ["gt"]).schema)
    for _ in range(restarts + 1):
        runtime.await_done(start_recoverable_counts(spark, source, out, ckpt))
    return runtime.snapshot(runtime.read_changelog(spark, out), ["gt"])


def sensor_tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` readings to arrive."""
    return tail(readings(spark, data_dir), ARRIVAL_ORDER, n)


_SENSOR_MICROS = """(SELECT *,
  (creation_time - (((creation_time % 1000) + 1000) % 1000)) // 1000 AS _us FROM sensor_readings)"""


def _window_counts_sql(size_us: int, slide_us: int) -> str:
    offsets = " UNION ALL ".join(
        f"SELECT CAST(floor(_us / {slide_us}) AS BIGINT) * {slide_us} - {k * slide_us} AS _start "
        f"FROM {_SENSOR_MICROS}" for k in range(size_us // slide_us))
    return (f"SELECT make_timestamp(_start) AS window_start, "
            f"make_timestamp(_start + {size_us}) AS window_end, count(*) AS \"count\" "
            f"FROM ({offsets}) GROUP BY _start")


# Reference SQL (DuckDB) of the decoded readings.
SENSOR_EVENT_TIME_DECODE_SQL = f"""
SELECT seq_index, arrival_time, creation_time, x, y, z, user_code, model, device, gt,
       make_timestamp(_us) AS event_time, make_timestamp(arrival_time * 1000) AS arrival
FROM {_SENSOR_MICROS}
"""

# Reference SQL (DuckDB) of the counts per label.
SENSOR_ACTIVITY_COUNTS_SQL = 'SELECT gt, count(*) AS "count" FROM sensor_readings GROUP BY gt'

# Reference SQL (DuckDB) of the counts per label after restarts.
SENSOR_COUNTS_STATE_RECOVERY_SQL = SENSOR_ACTIVITY_COUNTS_SQL

# Reference SQL (DuckDB) of the stairs readings.
SENSOR_STAIRS_READINGS_SQL = """
SELECT gt, model, arrival_time, creation_time FROM sensor_readings
WHERE gt IS NOT NULL AND gt LIKE '%stairs%'
"""

# Reference SQL (DuckDB) of the distinct readings.
SENSOR_DISTINCT_READINGS_SQL = "SELECT DISTINCT seq_index FROM sensor_readings"

# Reference SQL (DuckDB) of the ten-minute tumbling counts.
SENSOR_TUMBLING_COUNTS_SQL = _window_counts_sql(600_000_000, 600_000_000)

# Reference SQL (DuckDB) of the sliding counts.
SENSOR_SLIDING_COUNTS_SQL = _window_counts_sql(600_000_000, 300_000_000)

# Reference SQL (DuckDB) of the five latest sliding windows.
SENSOR_LATEST_WINDOWS_SQL = f"""
SELECT * FROM ({SENSOR_SLIDING_COUNTS_SQL}) ORDER BY window_start DESC LIMIT 5
"""

# Reference SQL (DuckDB) of the counts per user after deduplication.
SENSOR_DEDUP_USER_COUNTS_SQL = f"""
WITH scanned AS (
  SELECT user_code, _us, arrival_time, seq_index,
         max(_us) OVER (ORDER BY arrival_time, seq_index
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {_SENSOR_MICROS}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY user_code, _us ORDER BY arrival_time, seq_index) AS r
  FROM scanned)
SELECT user_code, count(*) AS "count" FROM firsts
WHERE r = 1 AND (prior_max IS NULL OR _us > prior_max - 5000000)
GROUP BY user_code
"""

# Reference SQL (DuckDB) of the last readings to arrive.
SENSOR_TAIL_ROWS_SQL = """
SELECT * FROM sensor_readings ORDER BY arrival_time DESC, seq_index DESC LIMIT 5
"""
