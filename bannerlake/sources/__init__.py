"""Readers that load Parquet feeds, CSV files and tables of whole CSV exports as string columns."""
