"""Standard order line measures, shared by all analyses.

Totals are additive, so they can be computed at a fine grain and rolled up. Ratios are computed from totals after
aggregation: a margin is total profit divided by total sales, never an average of line margins. Spark prunes unused
aggregates from a query, along with their source columns in the scan.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, expr, lit

from tillmark.functions.arithmetic import (
    ColumnOrName,
    to_column,
    margin_pct,
    minus,
    null_to_zero,
    pct,
    ratio,
    sum_if,
)
from tillmark.policy import DEEP_DISCOUNT, HEAVY_DISCOUNT

TOTAL_EXPRESSIONS = {
    "lines": "count(*)",
    "units": "sum(quantity)",
    "revenue": "sum(sales)",
    "profit": "sum(profit)",
    "discount_value": "sum(discount_value)",
    "gross_list_value": "sum(gross_list_value)",
    "discount_sum": "sum(discount)",
    "discount_count": "count(discount)",
}

Formulas = Mapping[str, tuple[Callable[..., Column], *tuple[str, ...]]]
"""Maps each measure name to a function and its argument names, which refer to columns or other measures."""

STANDARD_FORMULAS: Formulas = {
    "margin_pct": (margin_pct, "profit", "revenue"),
    "avg_discount_pct": (pct, "discount_sum", "discount_count"),
    "weighted_discount_pct": (pct, "discount_value", "gross_list_value"),
    "aov": (ratio, "revenue", "orders"),
    "avg_lines_per_order": (ratio, "lines", "orders"),
    "avg_order_profit": (ratio, "profit", "orders"),
    "revenue_per_customer": (ratio, "revenue", "customers"),
    "orders_per_customer": (ratio, "orders", "customers"),
    "repeat_rate_pct": (pct, "repeat_customers", "customers"),
    "return_rate_pct": (pct, "returned_orders", "orders"),
    "net_revenue": (minus, "revenue", "returned_revenue"),
    "net_profit": (minus, "profit", "returned_profit"),
    "net_margin_pct": (margin_pct, "net_profit", "net_revenue"),
}


def line_total_aggs() -> list[Column]:
    """Return aggregates that compute totals from order lines."""
    return [
        expr(f"{agg_expr} AS {name}") for name, agg_expr in TOTAL_EXPRESSIONS.items()
    ]


def sum_aggs(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def rollup_aggs() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain."""
    return sum_aggs(*TOTAL_EXPRESSIONS)


def distinct_count_aggs() -> list[Column]:
    """Return exact distinct counts of `orders` and `customers`. Unlike totals, these are not additive."""
    return [
        count_distinct("order_id").alias("orders"),
        count_distinct("customer_key").alias("customers"),
    ]


def build_measure(name: str, formulas: Formulas = STANDARD_FORMULAS) -> Column:
    """Build the expression for a measure from total and count columns."""
    if name not in formulas:
        return col(name)
    func, *arg_names = formulas[name]
    return func(*(build_measure(arg_name, formulas) for arg_name in arg_names))


def build_measures(
    *names: str, formulas: Formulas = STANDARD_FORMULAS
) -> dict[str, Column]:
    """Build a mapping of measure names to expressions for use with `withColumns`."""
    return {name: build_measure(name, formulas) for name in names}


def year_pivot_aggs(*years: int) -> list[Column]:
    """Return aggregates that pivot yearly totals into `revenue_<year>`, `profit_<year>` and `margin_<year>_pct`."""
    aggs = []
    for year in dict.fromkeys(years):
        revenue = sum_if(f"year = {year}", "revenue")
        profit = sum_if(f"year = {year}", "profit")
        aggs += [
            revenue.alias(f"revenue_{year}"),
            profit.alias(f"profit_{year}"),
            margin_pct(profit, revenue).alias(f"margin_{year}_pct"),
        ]
    return aggs


def repricing_gain(cap: Column | Decimal) -> Column:
    """Return the extra profit from reducing a line's discount to `cap`. Cost is independent of price."""
    return col("discount_value") - col("gross_list_value") * cap


def discount_aggs(cap: Decimal) -> list[Column]:
    """Return line aggregates for heavy and deep discounts, and the upper bound on profit recovered by `cap`."""
    return [
        sum_if(f"discount >= {HEAVY_DISCOUNT}", "sales").alias("revenue_at_30_plus"),
        sum_if(f"discount >= {HEAVY_DISCOUNT}", "profit").alias("profit_at_30_plus"),
        sum_if(f"discount >= {DEEP_DISCOUNT}", "profit").alias("profit_at_50_plus"),
        null_to_zero(sum_if(col("discount") > cap, repricing_gain(cap))).alias(
            "recovery_upper"
        ),
    ]


def lost_orders_profit_agg(cap: Decimal) -> Column:
    """Return the lower bound on profit recovered by `cap`, aggregated over orders with a `deepest` discount column."""
    return null_to_zero(-sum_if(col("deepest") > cap, "profit")).alias("recovery_lower")


def expected_gain(
    upper: ColumnOrName, lower: ColumnOrName, survival_rate: Column | Decimal
) -> Column:
    """Return a discount cap's expected gain if `survival_rate` of affected orders are retained and the rest lost."""
    survival_rate_col = lit(survival_rate)
    return to_column(upper).cast("double") * survival_rate_col + to_column(lower).cast(
        "double"
    ) * (1 - survival_rate_col)


def breakeven_survival_pct(upper: ColumnOrName, lower: ColumnOrName) -> Column:
    """Return the survival rate, as a percentage, at which a discount cap with these bounds breaks even."""
    return pct(-to_column(lower), minus(upper, lower))
