"""Column expressions that use only built-in Spark functions and work on batch and streaming DataFrames."""
