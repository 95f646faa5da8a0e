"""Batch jobs, organized into one package per subject area.

Jobs take DataFrames and stored tables as input. Each package's ``queries`` module provides entry points that run
them on a directory of raw feeds; these are functions of ``(spark, data_dir)`` that write only to scratch space.
Queries with an exact expected result have an equivalent DuckDB query in an adjacent ``<query>.sql`` file.
"""
