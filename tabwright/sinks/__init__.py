"""Sinks: keyed Parquet tables with an idempotent latest-wins merge."""
