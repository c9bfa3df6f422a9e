"""eventide: event analytics on Spark.

Operators are plain functions from DataFrames to a DataFrame, written with
built-in Spark expressions so that the same code runs on a bounded table and on
a Structured Streaming source. Jobs in :mod:`eventide.plans` compose them over
the message log and the side tables; :mod:`eventide.streaming` runs streaming
jobs to completion against checkpointed, restartable sinks.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
