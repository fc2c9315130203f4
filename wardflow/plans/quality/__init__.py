"""Data quality tests, reconciliation and profiling."""
