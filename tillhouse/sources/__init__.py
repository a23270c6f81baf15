"""Raw sales ingestion: CSV batches, the JSON feed, user uploads and dimension files."""
