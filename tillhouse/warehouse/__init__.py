"""Publish the six warehouse tables and two views to Spark's catalog or a SQL database."""
