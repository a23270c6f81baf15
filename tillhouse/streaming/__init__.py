"""Structured Streaming jobs that update tables as batches, files and documents arrive.

Sales can arrive months late and an ID can be resent at any time, so no job uses a watermark.
State is kept in Parquet tables instead of a state store, which would grow without bound.
"""
