"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of Parquet tables.

Each query passes the tables described in ``quayside.sources.dataset`` to a job or an operator.
Queries that write data use a new scratch folder. Every module has a companion ``_sql`` module
with the equivalent DuckDB SQL; the tests compare their results.
"""
