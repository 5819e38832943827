"""Predefined analytical queries over a folder of tables (see `sources.datasets`).

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Intermediate results
stay in the session's checkpoint folder until the application ends. Queries that can be expressed in
SQL have a reference definition alongside them, as a `..._SQL` constant in the DuckDB dialect.
"""
