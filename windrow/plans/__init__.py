"""Predefined queries over the standard tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
take an ``output_dir``, which defaults to a scratch directory that lasts until the application
exits. Each ``x_sql`` module defines the DuckDB SQL reference queries for module ``x``.
"""
