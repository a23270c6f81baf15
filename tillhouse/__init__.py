"""A retail sales warehouse on Apache Spark: ingestion, star schema, quality gate and reporting."""

__version__ = "0.1.0"
