"""Predefined queries: functions that take `(spark, folder)` and return a DataFrame.

`folder` contains the input tables. Queries that write output use a new directory under
`spark.checkpoint.dir` and return the data read back from it. To set the locations yourself, call
the underlying job in `roadair.plans` or `roadair.streaming` directly.

Each query module has a matching `*_sql` module with an independent reference implementation in
DuckDB SQL. The tests compare the results of the two.
"""
