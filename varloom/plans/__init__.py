"""Named queries that each run a job or an analysis over a directory of Parquet tables.

A query is a function `(spark, sf_dir) -> DataFrame`, where `sf_dir` is that directory. Queries that
persist output write it to a new path in the shared directory, then read it back and return it.
Where the result can be expressed in plain SQL, `<query>.sql` next to the query's code defines the
expected result; the tests compare the two.
"""
