"""Fraud investigation leads: review queues, repeated charges, similarity search and fraud rings."""
