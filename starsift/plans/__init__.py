"""Predefined queries that run the jobs, flows and reports with fixed parameters on a folder of tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. The input folder is never modified; output is
written to a new location in the session's shared folder. Each module has a companion ``*_sql`` module that
defines the expected results in plain DuckDB SQL, and the tests compare the two.
"""
