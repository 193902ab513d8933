"""Readers and writers for Parquet tables, raw CSV deliveries and CSV reports."""
