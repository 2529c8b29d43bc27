"""Built-in queries over a dataset directory, each a function of ``(spark, data_dir)``.

The directory is treated as read-only. A query that runs a job works on copies in scratch space
and returns the job's output. Each module has a companion ``_sql`` module with equivalent DuckDB
SQL, which the tests use as a reference.
"""
