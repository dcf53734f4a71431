"""Predefined jobs and reports for the customer data lake.

Each takes a SparkSession and a directory of input tables stored as `<name>.parquet`, and returns a DataFrame.
Jobs that write tables use a new temporary lake, so they can be run repeatedly and in any order.
Each module has a matching `<module>_sql` module that defines the expected results for tests as DuckDB SQL.
"""
