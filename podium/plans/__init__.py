"""Batch jobs and reports, grouped by subject area.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Each module has a companion
``*_sql`` module with reference queries in plain DuckDB SQL; the tests compare their results.
"""
