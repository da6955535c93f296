"""I/O for Parquet tables, text and CSV files, and the shared scratch directory."""
