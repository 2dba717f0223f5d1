"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes streaming DataFrames, a warehouse and a checkpoint directory, and
returns the running query. A stopped job resumes from its checkpoint without losing or duplicating
rows. No job drops late data or evicts events from its state.

The queries that take ``(spark, data_dir)`` replay a directory of source tables through these jobs.
"""
