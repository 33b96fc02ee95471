"""Data sources and sinks: CSV extracts, staging tables and published warehouses."""
