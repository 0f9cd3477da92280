"""Column expressions for the business rules, defined once and shared by all jobs."""
