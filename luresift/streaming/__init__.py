"""Structured Streaming jobs.

Every job has a ``start`` function that watches a landing directory of Parquet files and stores its
tables and checkpoint under ``output``. Without ``interval`` it processes the available files and
stops; restarting with the same ``output`` resumes from the checkpoint. With ``interval`` it keeps running.
"""
