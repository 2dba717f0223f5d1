"""Read-only reports.

Each report consists of a DataFrame transformation, which can run on stored or source tables, and a
``(spark, data_dir)`` query that applies it to a directory of source tables. Windows over an entire
key only process rows pre-aggregated by hour, day or file; other windows use a `Timeline`.
"""
