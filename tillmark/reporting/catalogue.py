"""Catalogue of the report's measures: display titles by folder, and formulas.

Measures with `pct` in the name are percentages (21.6, not 0.216), and those with `pp` are percentage-point differences.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillmark.functions.arithmetic import growth_pct, margin_pct, minus, pct
from tillmark.functions.measures import (
    STANDARD_FORMULAS,
    Formulas,
    breakeven_survival_pct,
    expected_gain,
)
from tillmark.star.calendar import data_through

# Measures by display folder, mapping each column name to its title in the report.
MEASURE_FOLDERS = {
    "Base": {
        "revenue": "Revenue",
        "profit": "Profit",
        "units": "Units",
        "lines": "Order Lines",
        "orders": "Orders",
        "customers": "Customers",
        "discount_value": "Discount Value",
        "gross_list_value": "Gross List Value",
    },
    "Ratios": {
        "margin_pct": "Margin %",
        "aov": "AOV",
        "avg_lines_per_order": "Avg Lines per Order",
        "revenue_per_customer": "Revenue per Customer",
        "avg_order_profit": "Avg Order Profit",
        "weighted_discount_pct": "Discount % (weighted)",
        "avg_discount_pct": "Discount % (unweighted)",
    },
    "Time": {
        "revenue_ly": "Revenue LY",
        "profit_ly": "Profit LY",
        "revenue_yoy": "Revenue YoY",
        "revenue_yoy_pct": "Revenue YoY %",
        "profit_yoy_pct": "Profit YoY %",
        "margin_ly_pct": "Margin % LY",
        "margin_change_pp": "Margin Change (pp)",
        "revenue_ytd": "Revenue YTD",
        "revenue_rolling_12m": "Revenue Rolling 12M",
        "daily_revenue_avg_3m": "Revenue 3M Moving Avg",
        "seasonality_index": "Seasonality Index",
    },
    "Shares and ranks": {
        "pct_of_revenue": "% of Total Revenue",
        "pct_of_profit": "% of Total Profit",
        "revenue_rank": "Revenue Rank",
        "cumulative_revenue_pct": "Cumulative Revenue %",
        "revenue_all_regions": "Revenue (All Regions)",
        "margin_vs_company_pp": "Margin % vs Company",
    },
    "Discounts": {
        "revenue_at_30_plus": "Revenue at 30%+ Discount",
        "profit_at_30_plus": "Profit at 30%+ Discount",
        "profit_at_50_plus": "Profit at 50%+ Discount",
        "pct_revenue_deep": "% Revenue Deeply Discounted",
        "discount_cap": "Discount Cap Value",
        "survival_rate": "Survival Rate Value",
        "recovery_upper": "Margin Recovery (Upper)",
        "recovery_lower": "Margin Recovery (Lower)",
        "recovery_at_survival": "Margin Recovery (at stated survival)",
        "breakeven_survival_rate_pct": "Break-even Survival Rate",
    },
    "Returns": {
        "returned_orders": "Returned Orders",
        "return_rate_pct": "Return Rate %",
        "returned_revenue": "Returned Revenue",
        "net_revenue": "Net Revenue",
        "returned_profit": "Returned Profit",
        "net_profit": "Net Profit",
        "net_margin_pct": "Net Margin %",
    },
    "Customers": {
        "repeat_customers": "Repeat Customers",
        "repeat_rate_pct": "Repeat Rate %",
        "new_customers": "New Customers",
        "orders_per_customer": "Orders per Customer",
    },
    "Targets": {
        "revenue_target": "Revenue Target",
        "attainment_pct": "Target Attainment %",
        "target_variance": "Target Variance",
        "target_status": "Target Status",
    },
    "Display": {"kpi_colour": "KPI Colour Margin", "data_through": "Last Refresh"},
}

MEASURES = {
    name: title for folder in MEASURE_FOLDERS.values() for name, title in folder.items()
}
_MEASURE_NAMES_BY_TITLE = {title: name for name, title in MEASURES.items()}

# Colours for the margin indicator on the report's KPI cards.
_RED, _AMBER, _GREEN = "#B3261E", "#E8A33D", "#1E7B4F"


def _margin_colour(change_pp: Column) -> Column:
    without_float_noise = F.round(change_pp, 11)
    return (
        when(without_float_noise <= -2, _RED)
        .when(without_float_noise < 0, _AMBER)
        .otherwise(_GREEN)
    )


def _target_status(revenue: Column, target: Column) -> Column:
    status = when(revenue >= target, "Met").otherwise("Missed")
    return (
        when(revenue.isNull(), "No actuals")
        .when(target.isNull(), "No target set")
        .otherwise(status)
    )


# A name without a formula is a base aggregate of the order lines; see `tillmark.reporting.aggregates`.
FORMULAS: Formulas = {
    **STANDARD_FORMULAS,
    "revenue_yoy": (minus, "revenue", "revenue_ly"),
    "revenue_yoy_pct": (growth_pct, "revenue", "revenue_ly"),
    "profit_yoy_pct": (growth_pct, "profit", "profit_ly"),
    "margin_ly_pct": (margin_pct, "profit_ly", "revenue_ly"),
    "margin_change_pp": (minus, "margin_pct", "margin_ly_pct"),
    "seasonality_index": (pct, "season_revenue", "typical_month_revenue"),
    "pct_of_revenue": (pct, "revenue", "revenue_all_products"),
    "pct_of_profit": (pct, "profit", "profit_all_products"),
    "cumulative_revenue_pct": (pct, "revenue_down_to_rank", "revenue_all_ranked"),
    "company_margin_pct": (margin_pct, "profit_company", "revenue_company"),
    "margin_vs_company_pp": (minus, "margin_pct", "company_margin_pct"),
    "pct_revenue_deep": (pct, "revenue_at_30_plus", "revenue"),
    "recovery_at_survival": (
        expected_gain,
        "recovery_upper",
        "recovery_lower",
        "survival_rate",
    ),
    "breakeven_survival_rate_pct": (
        breakeven_survival_pct,
        "recovery_upper",
        "recovery_lower",
    ),
    "attainment_pct": (pct, "revenue", "revenue_target"),
    "target_variance": (minus, "revenue", "revenue_target"),
    "target_status": (_target_status, "revenue", "revenue_target"),
    "kpi_colour": (_margin_colour, "margin_change_pp"),
    "data_through": (data_through, "calendar_end"),
}


def measure_name(name_or_title: str) -> str:
    name = _MEASURE_NAMES_BY_TITLE.get(name_or_title, name_or_title)
    if name not in MEASURES:
        raise ValueError(f"unknown measure: {name_or_title}")
    return name


def aggregates_behind(name: str) -> set[str]:
    """Recursively resolve a measure to the base aggregates it depends on."""
    if name not in FORMULAS:
        return {name}
    return set().union(
        *(aggregates_behind(dependency) for dependency in FORMULAS[name][1:])
    )
