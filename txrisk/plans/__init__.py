"""Named queries: each is a function of `(spark, data_dir)` that returns a DataFrame.

A query wires the operators, jobs and streams to the standard tables in a data directory. That directory is
treated as read-only; any output goes to a new directory under `spark.checkpoint.dir`.

Most queries have a matching `*_SQL` constant: a reference implementation in DuckDB SQL, written for clarity
rather than scale. It serves as the query's specification, and the tests assert that both give the same result.
"""
