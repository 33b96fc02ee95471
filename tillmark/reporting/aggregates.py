"""Base aggregates used by the measure formulas.

Each function computes a few related aggregates for a selection. Its result has one row per cell (a combination of
the selection's grouping attributes), or a coarser grain for aggregates that span cells, such as a company total.

The order lines are scanned at most four times: for amounts and orders, for customers, for the regions that have
targets, and for one daily summary from which all time, product and geography comparisons are derived.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    when,
)

from tillmark.functions.arithmetic import null_to_zero, ratio, sum_if
from tillmark.functions.measures import (
    discount_aggs,
    line_total_aggs,
    lost_orders_profit_agg,
    sum_aggs,
)
from tillmark.operators.lineage import pin
from tillmark.operators.ordering import with_dense_rank
from tillmark.reporting.selection import DATE_COLUMNS, Selection
from tillmark.star.calendar import in_window
from tillmark.star.dimensions import GEOGRAPHY, PRODUCT

_MONTH_ATTRIBUTES = ("month_no", "month_name")
_PRODUCT_LEVELS = (("product_id", "product_name"), ("sub_category",), ("category",))
_MAX_DAYS_PER_YEAR = 366

_ORDER_COUNTS = {"orders", "returned_orders", "recovery_lower"}
RETURN_TOTALS = {"returned_orders", "returned_revenue", "returned_profit"}
CUSTOMER_COUNTS = {"customers", "repeat_customers", "new_customers"}

# Aggregates that default to 0 instead of null for a cell with no matching lines.
ZERO_DEFAULT_AGGREGATES = {
    "lines",
    "recovery_upper",
    *_ORDER_COUNTS,
    *RETURN_TOTALS,
    *CUSTOMER_COUNTS,
}


def cell_amounts(selection: Selection, needed: set[str]) -> DataFrame:
    """Aggregate amounts for each cell that has lines, plus order and return aggregates if they are `needed`.

    Returns are counted from the flagged lines, because the return fact has no product and would ignore product filters.
    """
    flag_columns, amount_aggs, order_aggs = (
        [],
        [*line_total_aggs(), *discount_aggs(selection.discount_cap)],
        [],
    )
    if needed & RETURN_TOTALS:
        flag_columns = ["is_returned"]
        amount_aggs += [sum_if("is_returned", "sales").alias("returned_revenue")]
        amount_aggs += [sum_if("is_returned", "profit").alias("returned_profit")]
        order_aggs = [count_if("is_returned").alias("returned_orders")]
    lines_df = selection.lines(*flag_columns)
    if not needed & _ORDER_COUNTS:
        return lines_df.groupBy(*selection.by).agg(*amount_aggs)
    order_keys = selection.keys("order_id", *flag_columns)
    max_discount = F.max("discount").alias("deepest")
    orders_df = selection.model.per(
        "order_id",
        lines_df,
        lambda df: df.groupBy(*order_keys).agg(*amount_aggs, max_discount),
    )
    order_aggs += [
        count("*").alias("orders"),
        lost_orders_profit_agg(selection.discount_cap),
    ]
    return orders_df.groupBy(*selection.by).agg(
        *sum_aggs(*orders_df.drop(*order_keys, "deepest").columns), *order_aggs
    )


def cell_customers(selection: Selection, needed: set[str]) -> DataFrame:
    """Count total, repeat and new customers per cell.

    A customer is new in the cell that contains their earliest line, among the lines matching its non-date attributes.
    """
    all_time_selection = selection.without(DATE_COLUMNS)
    date_selection = selection.only(DATE_COLUMNS)
    lookback_days = selection.model.window.days if "new_customers" in needed else 0
    lines_df = all_time_selection.lines(
        *date_selection.keys(*date_selection.filters)
    ).filter(selection.near_selected_days(lookback_days))
    is_new = col("first_day") == F.min("first_day").over(
        Window.partitionBy(*all_time_selection.by, "customer_key")
    )

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *selection.by, "customer_key", date_selection.passes().alias("is_selected")
        )
        customer_aggs = [
            expr("count(DISTINCT order_id) > 1 AS repeats"),
            F.min("date_key").alias("first_day"),
        ]
        return grouped.agg(*customer_aggs).withColumn("is_new", is_new)

    return (
        selection.model.per("customer_key", lines_df, aggregate_by_customer)
        .filter("is_selected")
        .groupBy(*selection.by)
        .agg(
            count("*").alias("customers"),
            count_if("repeats").alias("repeat_customers"),
            count_if("is_new").alias("new_customers"),
        )
    )


def _prior_year_totals(selection: Selection) -> DataFrame:
    """Compute prior-year totals by shifting daily totals forward a year before applying date filters and grouping."""
    shifted_df = (
        selection.without(DATE_COLUMNS)
        .totals("date_key")
        .withColumn("date_key", add_months("date_key", 12))
    )
    return (
        selection.dated(shifted_df)
        .filter(
            in_window("date_key", selection.model.window)
            & selection.only(DATE_COLUMNS).passes()
        )
        .groupBy(*selection.by)
        .agg(F.sum("revenue").alias("revenue_ly"), F.sum("profit").alias("profit_ly"))
    )


def _trailing_window_cells(selection: Selection) -> DataFrame:
    """Return the cells whose trailing windows may contain sales, with their `last_day`, including cells with no lines.

    The periods are safe to broadcast because there is at most one per calendar day.
    """
    all_time_selection = selection.without(DATE_COLUMNS)
    periods_df = (
        selection.days()
        .groupBy(*selection.only(DATE_COLUMNS).by)
        .agg(F.max("date_key").alias("last_day"))
    )
    explode_months = "explode(sequence(month_start, add_months(month_start, 12), INTERVAL 1 MONTH)) AS reached"
    months_df = (
        all_time_selection.totals("month_start")
        .selectExpr(*all_time_selection.by, explode_months)
        .distinct()
    )
    return months_df.join(
        broadcast(periods_df), col("reached") == trunc("last_day", "month")
    ).drop("reached")


def _trailing_revenue(selection: Selection) -> DataFrame:
    """Compute revenue over trailing windows that end on each cell's last day.

    A window's revenue is the difference between the running totals at its two boundaries. The boundary dates are
    unioned into the daily series, so each cell adds four rows regardless of window length.
    """

    def subtract_months(months: int) -> str:
        shifted_date = f"add_months(last_day, -{months})"
        return f"if(last_day = last_day(last_day), last_day({shifted_date}), {shifted_date})"

    boundaries = {
        "end": "last_day",
        "ytd": "trunc(last_day, 'year') - 1",
        "12m": subtract_months(12),
        "3m": subtract_months(3),
    }
    map_args = ", ".join(
        f"'{boundary}', {date_expr}" for boundary, date_expr in boundaries.items()
    )
    boundaries_df = _trailing_window_cells(selection).selectExpr(
        "*", f"explode(map({map_args})) AS (edge, day)"
    )
    all_time_selection = selection.without(DATE_COLUMNS)
    daily_df = all_time_selection.totals("date_key").selectExpr(
        *all_time_selection.by, "date_key AS day", "revenue"
    )
    cumulative_window = Window.partitionBy(*all_time_selection.by).orderBy("day")
    running_totals_df = boundaries_df.unionByName(
        daily_df, allowMissingColumns=True
    ).withColumns(
        {
            "earned": null_to_zero(F.sum("revenue").over(cumulative_window)),
            "days": count("revenue").over(cumulative_window),
        }
    )
    window_totals = {
        boundary: [
            sum_if("edge = 'end'", total) - sum_if(f"edge = '{boundary}'", total)
            for total in ("earned", "days")
        ]
        for boundary in boundaries
    }
    window_revenue = {
        boundary: when(day_count > 0, revenue)
        for boundary, (revenue, day_count) in window_totals.items()
    }
    return (
        running_totals_df.filter("edge IS NOT NULL")
        .groupBy(*selection.by)
        .agg(
            window_revenue["ytd"].alias("revenue_ytd"),
            window_revenue["12m"].alias("revenue_rolling_12m"),
            ratio(*window_totals["3m"]).alias("daily_revenue_avg_3m"),
        )
    )


def _mean_revenue_per_period(
    name: str, period: str, kept_dates: Collection[str], selection: Selection
) -> DataFrame:
    """Compute mean revenue per period over the whole calendar, ignoring date attributes not in `kept_dates`."""
    relaxed_selection = selection.without(
        [attribute for attribute in DATE_COLUMNS if attribute not in kept_dates]
    )
    return (
        relaxed_selection.totals(period)
        .groupBy(*relaxed_selection.by)
        .agg(ratio(F.sum("revenue"), count("revenue")).alias(name))
    )


def _totals_ignoring_attributes(
    suffix: str, attributes: Collection[str], selection: Selection
) -> DataFrame:
    """Compute revenue and profit, ignoring any grouping and filters on the given attributes."""
    relaxed_selection = selection.without(attributes)
    return relaxed_selection.totals().selectExpr(
        *relaxed_selection.by,
        f"revenue AS revenue_{suffix}",
        f"profit AS profit_{suffix}",
    )


def _rank_partition_columns(selection: Selection) -> list[str]:
    """Return the columns to rank within: all grouping attributes except the finest product level among them."""
    finest_level = next(
        (
            level
            for level in _PRODUCT_LEVELS
            if any(name in selection.by for name in level)
        ),
        (),
    )
    return [name for name in selection.by if name not in finest_level]


def _ranks(selection: Selection) -> DataFrame:
    """Compute revenue rank and cumulative revenue. Both are null unless the grouping includes a product level."""
    cells_df = selection.totals().select(*selection.by, "revenue")
    if selection.only(PRODUCT.attributes).by:
        ranked_df = with_dense_rank(
            pin(cells_df), "revenue", within=_rank_partition_columns(selection)
        )
    else:
        ranked_df = cells_df.selectExpr(
            "*", "bigint(NULL) AS position", "nullif(revenue, revenue) AS running"
        )
    return ranked_df.selectExpr(
        *selection.by, "position AS revenue_rank", "running AS revenue_down_to_rank"
    )


def _rank_partition_revenue(selection: Selection) -> DataFrame:
    return (
        selection.totals()
        .groupBy(*_rank_partition_columns(selection))
        .agg(F.sum("revenue").alias("revenue_all_ranked"))
    )


def _target_totals(selection: Selection) -> DataFrame:
    """Sum the revenue targets for the years and regions that each cell covers. Other attributes don't filter targets."""
    date_selection = selection.only(DATE_COLUMNS)
    geo_selection = selection.only(GEOGRAPHY.attributes)
    years_df = selection.days().select(*date_selection.keys("year")).distinct()
    regions_df = (
        geo_selection.lines("region").select(*geo_selection.keys("region")).distinct()
    )
    targets_df = (
        selection.model.targets().join(years_df, "year").join(regions_df, "region")
    )
    return targets_df.groupBy(*date_selection.by, *geo_selection.by).agg(
        *sum_aggs("revenue_target")
    )


@dataclass(frozen=True)
class Comparison:
    """A set of aggregates that depend on data outside a cell's own lines.

    `lifted` lists the attributes whose filters are ignored, which the daily summary must retain. `days_back` is the
    lookback in days before the selected dates, or None for the whole calendar. With `adds_cells`, a cell is reported
    whenever these aggregates have a value for it, even if it has no lines.
    """

    columns: tuple[str, ...]
    compute: Callable[[Selection], DataFrame]
    lifted: tuple[str, ...] = ()
    days_back: int | None = 0
    adds_cells: bool = False
    reads_summary: bool = True


def _benchmark_comparison(
    suffix: str, ignored_attributes: tuple[str, ...]
) -> Comparison:
    return Comparison(
        (f"revenue_{suffix}", f"profit_{suffix}"),
        partial(_totals_ignoring_attributes, suffix, ignored_attributes),
        ignored_attributes,
    )


def _period_mean_comparison(
    name: str, period: str, kept_dates: Collection[str]
) -> Comparison:
    return Comparison(
        (name,),
        partial(_mean_revenue_per_period, name, period, kept_dates),
        days_back=None,
    )


COMPARISONS = (
    Comparison(
        ("revenue_ly", "profit_ly"),
        _prior_year_totals,
        days_back=_MAX_DAYS_PER_YEAR,
        adds_cells=True,
    ),
    Comparison(
        ("revenue_ytd", "revenue_rolling_12m", "daily_revenue_avg_3m"),
        _trailing_revenue,
        days_back=_MAX_DAYS_PER_YEAR,
        adds_cells=True,
    ),
    Comparison(
        ("revenue_target",), _target_totals, adds_cells=True, reads_summary=False
    ),
    Comparison(("revenue_rank", "revenue_down_to_rank"), _ranks),
    Comparison(("revenue_all_ranked",), _rank_partition_revenue),
    _period_mean_comparison("season_revenue", "year", _MONTH_ATTRIBUTES),
    _period_mean_comparison("typical_month_revenue", "month_index", ()),
    _benchmark_comparison("all_products", PRODUCT.attributes),
    _benchmark_comparison("all_regions", GEOGRAPHY.attributes),
    _benchmark_comparison("company", PRODUCT.attributes + GEOGRAPHY.attributes),
)


def with_minimal_summary(
    selection: Selection, comparisons: Collection[Comparison]
) -> Selection:
    """Return the selection with the smallest daily summary that covers all the given comparisons."""
    lookbacks = [
        comparison.days_back for comparison in comparisons if comparison.reads_summary
    ]
    if not lookbacks:
        return selection
    date_filter = (
        lit(True) if None in lookbacks else selection.near_selected_days(max(lookbacks))
    )
    return selection.summarised(
        {name for comparison in comparisons for name in comparison.lifted}, date_filter
    )
