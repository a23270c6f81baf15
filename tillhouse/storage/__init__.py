"""Readers and writers for pipeline tables on any file system that Spark supports."""
