"""Predefined queries over a directory of recorded tables; see ``feedloom.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries backed by a streaming job run it
over the full recording, in a new directory under ``spark.checkpoint.dir``, and return its output.
Each ``*_sql`` module provides reference DuckDB SQL for the corresponding query module.
"""
