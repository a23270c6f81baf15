"""Data quality: the pre-publish quality gate and diagnostic checks."""
