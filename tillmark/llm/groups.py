"""Attach group aggregates to each row under heavy key skew, where one group may hold a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.operators.joins import null_safe_join


def with_group_totals(
    df: DataFrame, key: str, *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping only groups that satisfy `having`. `df` is read twice.

    A window function would send a whole group to one task, so groups are pre-aggregated and joined back instead. A
    null-safe join on a nullable key reshuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    return null_safe_join(
        df, df.groupBy(key).agg(*map(expr, agg_exprs)).filter(having), [key], "inner"
    )
