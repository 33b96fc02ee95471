"""The star schema: cleans raw order lines, builds dimension and fact tables, and exposes them for analysis."""
