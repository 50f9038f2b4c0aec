"""Table sources: Parquet scans, line parsers and persisted model tables."""

from tessellate.sources.tables import scan_table

__all__ = ["scan_table"]
