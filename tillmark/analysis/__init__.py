"""Business analyses, each implemented as one function.

Every function takes a SparkSession and a source (a published star schema, a staging directory or an open model) and
returns a DataFrame. Unpartitioned windows are used only on small aggregates with one row per month, region, band or
sub-category. Data at order, customer or product grain is ordered with `tillmark.operators.ordering`.
"""
