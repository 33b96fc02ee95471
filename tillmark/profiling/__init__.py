"""Read-only data quality jobs that profile raw source data before any cleaning rules are applied."""
