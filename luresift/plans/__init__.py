"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains one ``<table>.parquet`` for each input table. Queries that run a full job write
its output to a new directory under ``spark.checkpoint.dir``. Each query module has a companion ``_sql``
module with DuckDB SQL equivalents of its exact queries, which the tests use as reference implementations.
"""
