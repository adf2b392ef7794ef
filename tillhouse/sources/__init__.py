"""Data sources: Parquet snapshots, CSV exports and message topics."""
