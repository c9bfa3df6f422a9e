"""File sources: JSON, CSV, text lines and throttled file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.filters import strip_whitespace

#: Files that a micro-batch takes, by their bytes, unless a number of files is given.
BATCH_BYTES = 1 << 30


def from_rows(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """A typed table from literal rows (small lookup tables and tests)."""
    return spark.createDataFrame(rows, ddl)


def read_json(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Scan JSON lines; without a schema one is inferred from the data."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             sep: str = ",", fail_fast: bool = False) -> DataFrame:
    """CSV with a header row: declared types, or inferred ones when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if fail_fast:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def clean_entries(lines: DataFrame, column: str = "line", name: str = "entry") -> DataFrame:
    """Lines with surrounding white space removed; blank lines dropped, repeats kept."""
    stripped = lines.select(strip_whitespace(F.col(column)).alias(name))
    return stripped.where(F.col(name).isNotNull() & (F.col(name) != ""))


def stream_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Replay a folder of files as a stream, a bounded number of bytes or of files per trigger.

    Every micro-batch has a fixed cost and may rewrite the whole result, so many small files
    are best taken together.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def table_pattern(path: str) -> str:
    """A pattern that matches just ``path``. Streams refuse the path of a single
    file, but take a pattern that matches one file or one folder, in any store."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table_file(spark: SparkSession, file_path: str, files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Stream a stored table, a single file or a folder of them; its schema comes
    from a batch read."""
    schema = spark.read.format(fmt).load(file_path).schema
    return stream_files(spark, table_pattern(file_path), schema, fmt=fmt,
                        files_per_trigger=files_per_trigger)


def stream_lines(spark: SparkSession, path: str | None = None, host: str | None = None,
                 port: int | None = None) -> DataFrame:
    """Unbounded text lines from a folder of text files, or from a socket."""
    if host is not None:
        return (spark.readStream.format("socket").option("host", host)
                .option("port", int(port)).load().withColumnRenamed("value", "line"))
    return spark.readStream.text(path).withColumnRenamed("value", "line")
