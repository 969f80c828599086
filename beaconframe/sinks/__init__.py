"""Idempotent Parquet sinks: full overwrite, daily partition overwrite and upsert by key."""
