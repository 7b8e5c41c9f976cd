"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables and is never modified. A query that writes uses a new store
under `spark.checkpoint.dir`, making it a dry run of the job with the same name. Each module has a
`<module>_sql` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
