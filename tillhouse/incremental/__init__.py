"""Incremental table updates that avoid a full rebuild. All jobs are idempotent."""
