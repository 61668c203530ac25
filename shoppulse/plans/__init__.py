"""Predefined queries over a directory of the shop's tables, called as ``query(spark, folder)``.

All queries use default parameters. Those that run a job write to a new output directory under
``spark.checkpoint.dir`` and return the job's output.

Each query is paired with a reference implementation in DuckDB SQL, written for clarity rather than
performance. The tests compare their results.
"""
