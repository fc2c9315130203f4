"""Discover the files that publishers link to, ingest the new ones and audit the landed files."""
