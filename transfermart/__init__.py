"""Apache Spark pipelines that turn raw token transfer feeds into USD-valued tables and reports."""

__version__ = "0.1.0"
