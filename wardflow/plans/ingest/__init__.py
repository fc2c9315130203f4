"""Ingest landed CSV files into tables, handling schema drift in their headers."""
