"""Jobs: each reads the tables of one folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults.
Reference SQL (DuckDB dialect, tables registered as views under their own
names) sits beside a job as an upper-case constant where it can state the
result exactly; the tests compare the job against it.
"""
