"""Staging tables, the star schema, and the jobs that refresh them."""
