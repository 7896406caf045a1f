"""Batch jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Jobs that write data also take ``output``. If it is omitted, they write to a temporary directory
that exists for the lifetime of the Spark application.

Each module's ``*_sql`` counterpart defines equivalent DuckDB queries, and the tests compare their results.
"""
