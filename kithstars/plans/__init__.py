"""Named queries: functions that take ``(spark, data_dir)`` and run a job on a directory of tables.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant: a DuckDB reference
implementation written for clarity rather than scale. The tests compare the two results.
"""
