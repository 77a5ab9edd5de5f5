"""Batch jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables (``<name>.parquet``
or ``<name>/``), reads what it needs and returns a DataFrame. Where the result
can be stated in SQL, the module keeps that SQL beside the job as a constant
named ``<JOB>_SQL`` (DuckDB dialect, tables registered under their names); the
test suite runs both and compares them.
"""
