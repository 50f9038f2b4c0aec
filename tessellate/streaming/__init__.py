"""Structured Streaming jobs: tick ingestion with idempotent micro-batch merges,
watermarked sliding-window dip detection, alert sinks and online table learning."""
