"""Built-in jobs and reports over a folder of Parquet inputs.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Queries that write
tables use a fresh scratch store. Each module ``x`` has a companion ``x_sql`` with the equivalent
DuckDB SQL so that the tests can compare their results.
"""
