"""Readers and writers for the salon tables: Parquet folders and legacy Windows-1251 CSV exports."""
