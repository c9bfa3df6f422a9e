"""Replay of stored rows as a stream whose micro-batches follow their times.

A file stream takes files by their age, which need not follow the times of the rows in
them, and drops what is older than its watermark. Here the rows are written once into
one folder per day and then handed to the running query in the order of the days, as many
at a time as a micro-batch may hold. A watermark then never passes a row that is still
to come, so a stream over many small batches returns what one large batch would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from eventide.session import scratch_path

DAY_S = 86400
#: Days since 1970 that have a folder of their own; what lies before or after joins the first or the last.
FIRST_DAY, LAST_DAY = 0, 47482
BATCH_BYTES = 1 << 30


def nullable(rows: DataFrame) -> StructType:
    """The schema of the rows with every column nullable, as files have it."""
    return StructType([StructField(f.name, f.dataType) for f in rows.schema.fields])


class _Folder:
    """A folder in any store that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def make(self) -> None:
        self._files.mkdirs(self._path(self.path))

    def days(self) -> dict[int, int]:
        """Bytes of each day's folder."""
        found = (status.getPath() for status in self._files.listStatus(self._path(self.path)))
        return {int(p.getName().split("=")[1]): self._files.getContentSummary(p).getLength()
                for p in found if "=" in p.getName()}

    def hand_over(self, day: int, to: str) -> None:
        if not self._files.rename(self._path(f"{self.path}/day={day}"), self._path(f"{to}/day={day}")):
            raise OSError(f"could not move day {day} from {self.path} to {to}")


def replay(inputs: dict[str, tuple[DataFrame, str]], start: Callable[[dict[str, DataFrame]], StreamingQuery],
           batch_bytes: int = BATCH_BYTES) -> dict[str, DataFrame]:
    """Run a stream over bounded tables in the order of their times; return the tables as written.

    ``inputs`` names each table with its time column (null times come first). ``start``
    gets a stream for each name and returns the started query, which is stopped once it has
    taken everything. A micro-batch takes whole days, up to ``batch_bytes`` of all tables or one day.
    """
    spark = next(iter(inputs.values()))[0].sparkSession
    root = scratch_path(spark, "replay")
    waiting, streams = {}, {}
    for name, (rows, time) in inputs.items():
        day = F.coalesce(F.floor(F.unix_seconds(time) / DAY_S), F.lit(FIRST_DAY))
        rows.withColumn("day", F.least(F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY))) \
            .write.partitionBy("day").parquet(f"{root}/{name}/waiting")
        waiting[name] = _Folder(spark, f"{root}/{name}/waiting")
        _Folder(spark, f"{root}/{name}/taken").make()
        streams[name] = spark.readStream.schema(nullable(rows)).option("recursiveFileLookup", True).parquet(f"{root}/{name}/taken")
    sizes = {name: folder.days() for name, folder in waiting.items()}
    query = start(streams)
    try:
        held = 0
        for day in sorted(set().union(*sizes.values())):
            size = sum(days.get(day, 0) for days in sizes.values())
            if held and held + size > batch_bytes:
                query.processAllAvailable()
                held = 0
            for name, folder in waiting.items():
                if day in sizes[name]:
                    folder.hand_over(day, f"{root}/{name}/taken")
            held += size
        query.processAllAvailable()
    finally:
        query.stop()
    return {name: spark.read.schema(nullable(rows)).option("recursiveFileLookup", True).parquet(f"{root}/{name}/taken")
            for name, (rows, _) in inputs.items()}
