"""Batch jobs that create and maintain the warehouse tables.

Each module provides jobs that take a warehouse and DataFrames, for use by a scheduler, and queries
that take ``(spark, data_dir)`` and run those jobs on a directory of source tables in a new warehouse.
"""
