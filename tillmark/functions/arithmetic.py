"""Ratio and percentage expressions. Monetary values stay decimal until division; division by zero returns null."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

ColumnOrName = Column | str

_MONEY_SCALE_FACTOR = 10_000


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def minus(value: ColumnOrName, other: ColumnOrName) -> Column:
    return to_column(value) - to_column(other)


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return try_divide(to_column(part).cast("double"), whole)


def pct(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return try_divide(to_column(part).cast("double") * 100, whole)


def growth_pct(value: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the percentage change from `earlier`. The denominator is signed, so a negative base flips the sign."""
    return pct(minus(value, earlier), earlier)


def margin_pct(
    profit: ColumnOrName = "profit", revenue: ColumnOrName = "revenue"
) -> Column:
    """Return profit as a percentage of revenue.

    Both are scaled to whole numbers first, so that equal margins produce identical doubles and compare as equal.
    """
    return pct(
        to_column(profit) * _MONEY_SCALE_FACTOR,
        to_column(revenue) * _MONEY_SCALE_FACTOR,
    )


def share_pct(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's percentage of its partition total. Intended for aggregated data, such as one row per region."""
    return pct(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def sum_if(condition: Column | str, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition` (a Column or SQL expression). Return null if no rows match."""
    return F.sum(
        when(
            expr(condition) if isinstance(condition, str) else condition,
            to_column(value),
        )
    )


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))
