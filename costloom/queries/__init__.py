"""Predefined queries over a directory of billing tables. Each takes ``(spark, data_dir)``.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``; use the jobs in
``costloom.plans`` and ``costloom.streaming`` to maintain a persistent one. The ``*_sql`` modules provide
independent reference implementations in DuckDB SQL for the tests.
"""
