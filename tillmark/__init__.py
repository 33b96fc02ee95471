"""Retail sales and margin analytics on Apache Spark, from raw extracts to report datasets."""
