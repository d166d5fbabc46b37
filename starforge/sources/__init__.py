"""Readers for Parquet tables, folders of CSV files and ZIP archives."""
