"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the Parquet tables ``payments``, ``export_lines``, ``labelled_customers``,
``score_requests``, ``holdout_scores``, ``model_runs`` and ``forest_trees``. Queries that run a full
job write to a new output folder under ``spark.checkpoint.dir`` and return the job's main table.

Each module has a companion ``<module>_sql`` with the equivalent queries in DuckDB SQL.
"""
