"""Data quality checks, validation gates, quarantine tables and profiling."""
