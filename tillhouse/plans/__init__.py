"""End-to-end pipelines that ingest, build, validate, load and export data."""
