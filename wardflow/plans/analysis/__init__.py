"""Trends, rankings and breakdowns over the latest version of each return."""
