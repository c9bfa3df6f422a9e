"""Text line jobs: streaming word count and string length through UDFs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import word_count as count_words
from eventide.operators.udfs import text_length_rowwise, text_length_vectorised
from eventide.plans.common import drain_table
from eventide.sources.files import stream_table_file
from eventide.tables import TEXT_LINES, read_table, table_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each space-separated word of a line stream (complete mode)."""
    lines = stream_table_file(spark, table_path(data_dir, TEXT_LINES))
    return drain_table(spark, count_words(lines, "line"), "word-count", ["word"], mode="complete")


def text_length_udf(spark: SparkSession, data_dir: str, vectorised: bool = True) -> DataFrame:
    """Length of each line in code points, by the vectorised or the row-wise UDF."""
    fn = text_length_vectorised if vectorised else text_length_rowwise
    lines = read_table(spark, data_dir, TEXT_LINES)
    return lines.select("line", fn(F.col("line")).alias("length"))


# Reference SQL (DuckDB) of the word counts.
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""

# Reference SQL (DuckDB) of the line lengths.
TEXT_LENGTH_UDF_SQL = "SELECT line, CAST(length(line) AS INTEGER) AS length FROM text_lines"
