"""Jobs over the message log and side tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` where
``data_dir`` is a folder of Parquet tables. Jobs that are streams by nature run
as Structured Streaming queries over the stored log, drained into checkpointed
sinks under the session's checkpoint folder, and return what the sink holds.
"""
