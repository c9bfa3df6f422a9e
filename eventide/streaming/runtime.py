"""Start, drain and stop streaming queries against checkpointed sinks.

Operators never start queries; this module does. Each sink is restartable:

* append results go to a Parquet file sink, whose commit log makes every row
  land exactly once across restarts;
* results that depend on the batch before them carry its rows on (:func:`start_carrying`);
* update and complete results go to a *changelog*: each micro-batch is written
  to its own ``batch_id=N`` folder, overwritten when a batch is retried, so a
  retry replaces its own output instead of duplicating it. The current table is
  the latest row per key over the changelog (:func:`snapshot`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def _writer(df: DataFrame, checkpoint: str, mode: str, query_name: str | None,
            every: str | None, available_now: bool, continuous: str | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if continuous:
        writer = writer.trigger(continuous=continuous)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query to finish; re-raise its failure if it failed."""
    query.awaitTermination(timeout_s)
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def start_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                query_name: str | None = None, every: str | None = None,
                available_now: bool = True, options: dict | None = None) -> StreamingQuery:
    """Append a stream to a file sink (exactly once through the sink's commit log)."""
    writer = _writer(df, checkpoint, "append", query_name, every, available_now, None)
    writer = writer.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start(path)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to ``path/batch_id=N``.

    The batch is used once: looking first whether it has rows would compute and commit its state twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def start_changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
                    query_name: str | None = None, every: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Write the changed (update) or full (complete) result of each batch to a changelog."""
    writer = _writer(df, checkpoint, mode, query_name, every, available_now, None)
    return writer.foreachBatch(changelog_writer(path)).start()


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append", query_name: str | None = None, every: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to a function, with progress kept in ``checkpoint``."""
    writer = _writer(df, checkpoint, mode, query_name, every, available_now, None)
    return writer.foreachBatch(handler).start()


def start_carrying(df: DataFrame, step: Callable[[DataFrame, DataFrame | None], DataFrame], path: str, checkpoint: str,
                   query_name: str | None = None, every: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Derive the rows of each micro-batch from its input and from the rows of the batch before it.

    ``step`` gets the batch and the rows that it returned last time (None at first). They are
    written to ``path/batch_id=N`` like a changelog, so a batch that is retried starts from
    the same rows again, and whatever ``step`` leaves out is forgotten.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.parquet(f"{path}/{BATCH_COLUMN}={batch_id - 1}") if batch_id else None
        step(batch, before).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return start_batches(df, write, checkpoint, query_name=query_name, every=every, available_now=available_now)


def start_console(df: DataFrame, mode: str = "append", truncate: bool = False,
                  num_rows: int = 20, every: str | None = None,
                  continuous: str | None = None, checkpoint: str | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Print each micro-batch on the console (for watching a live job)."""
    writer = df.writeStream.outputMode(mode).format("console")
    writer = writer.option("truncate", str(truncate).lower()).option("numRows", num_rows)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if continuous:
        writer = writer.trigger(continuous=continuous)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def start_memory(df: DataFrame, name: str, mode: str = "complete",
                 every: str | None = None) -> StreamingQuery:
    """Keep the result of a stream in a table named ``name`` that SQL can query
    while the stream runs. The rows live in driver memory, so this is for
    bounded results (a few keys); larger results use :func:`publish_view`."""
    writer = df.writeStream.outputMode(mode).format("memory").queryName(name)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def fan_out(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function sending each non-empty batch to several writers.

    The batch is persisted once so that the writers do not recompute it, and
    released afterwards.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def init_changelog(spark: SparkSession, path: str, schema) -> None:
    """Create an empty changelog with the result schema, so that it reads back
    as an empty table when a job has no input at all."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(
        f"{path}/{BATCH_COLUMN}=-1")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a changelog folder, with their ``batch_id``."""
    return spark.read.parquet(path)


def snapshot(changelog: DataFrame, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
    """Current table of a changelog: per key, the row of its latest change.

    A key's row is taken whole from the batch with the greatest ``order``;
    null key values form their own group. This is one aggregation with a
    partial step before the shuffle, so a key changed in every batch costs one
    row per task, not one row per batch, at the shuffle.
    """
    values = [c for c in changelog.columns if c not in keys and c != order]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])


def drain_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   query_name: str | None = None) -> StreamingQuery:
    """Process everything available into a file sink, then stop."""
    return await_done(start_files(df, path, checkpoint, fmt=fmt, query_name=query_name))


def drain_to_changelog(df: DataFrame, path: str, checkpoint: str, mode: str = "update",
                       query_name: str | None = None) -> StreamingQuery:
    """Process everything available into a changelog, then stop."""
    init_changelog(df.sparkSession, path, df.schema)
    return await_done(start_changelog(df, path, checkpoint, mode=mode, query_name=query_name))


def publish_view(spark: SparkSession, name: str, changelog_path: str, keys: list[str]) -> DataFrame:
    """Expose the current table of a changelog to SQL under ``name``.

    The view reads the batches written so far from the shared file system. Refresh
    it (``spark.catalog.refreshTable``) to see later ones; :func:`start_published`
    does so after each batch.
    """
    view = snapshot(read_changelog(spark, changelog_path), keys)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def start_published(df: DataFrame, name: str, keys: list[str], path: str, checkpoint: str,
                    mode: str = "complete", every: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream whose current table SQL can query under ``name`` all the while."""
    spark = df.sparkSession
    init_changelog(spark, path, df.schema)
    publish_view(spark, name, path, keys)
    write = changelog_writer(path)

    def write_and_refresh(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        spark.catalog.refreshTable(name)

    return start_batches(df, write_and_refresh, checkpoint, mode=mode, every=every, available_now=available_now)
