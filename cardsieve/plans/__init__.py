"""Batch jobs that load the warehouse and keep its models and history tables up to date."""
