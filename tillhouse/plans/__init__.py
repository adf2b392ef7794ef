"""Named queries: functions that take ``(spark, data_dir)`` and run one job over the tables in a data directory.

Queries that write tables or checkpoints use a new directory under ``spark.checkpoint.dir`` and return the stored
output. Queries with exact results have a matching ``*_SQL`` constant with the equivalent DuckDB SQL, which assumes
a UTC session. The tests compare the two.
"""
