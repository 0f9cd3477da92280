"""Data sources and sinks: Parquet tables, CSV extracts, the warehouse and JDBC."""
