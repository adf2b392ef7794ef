"""Batch ETL jobs: the main application and its components."""
