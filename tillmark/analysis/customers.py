"""Customer analytics. Repeat customers are defined by distinct orders (two or more), and names are always masked."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from tillmark.analysis.grains import activity_totals, customer_counts
from tillmark.functions.arithmetic import (
    growth_pct,
    null_to_zero,
    pct,
    ratio,
    share_pct,
    sum_if,
)
from tillmark.functions.bands import label_by_lower_bound
from tillmark.functions.measures import build_measures, line_total_aggs, sum_aggs
from tillmark.operators.checks import require
from tillmark.operators.frames import conform_to_schema, aggregate_and_unpivot
from tillmark.operators.grouping import (
    YEAR_AND_TOTAL_LEVELS,
    aggregate_by_levels,
    fill_missing_steps,
    ensure_total_row,
)
from tillmark.operators.joins import null_safe_join
from tillmark.operators.lineage import pin
from tillmark.operators.ordering import with_row_numbers
from tillmark.star.calendar import month_label, with_date_attributes
from tillmark.star.dimensions import CUSTOMER, MASKED_NAME
from tillmark.star.model import SalesModel, Source, open_model

_FREQUENCY_BANDS = {
    "1 order": 1,
    "2 orders": 2,
    "3-5 orders": 3,
    "6-10 orders": 6,
    "11+ orders": 11,
}
_TOP_PCTS = (1, 10, 20, 50)

# The middle six-month cohort is suspected of underperforming; the adjacent cohorts are included for comparison.
_ACQUISITION_WINDOWS = (
    ("2019-10", "2020-03"),
    ("2020-04", "2020-09"),
    ("2020-10", "2021-03"),
)
_DAYS_PER_MONTH = 30.44

MASKED_CUSTOMER_SCHEMA = f"customer_id string, {MASKED_NAME} string, segment string"


def aggregate_customer_lifetimes(
    model: SalesModel, until: date | None = None
) -> DataFrame:
    """Aggregate totals, distinct `orders`, and the `first_order` and `last_order` dates per customer key."""
    lines = (
        model.lines()
        if until is None
        else model.lines().filter(col("date_key") <= until)
    )
    return lines.groupBy("customer_key").agg(
        *line_total_aggs(),
        count_distinct("order_id").alias("orders"),
        F.min("date_key").alias("first_order"),
        F.max("date_key").alias("last_order"),
    )


def customer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count active, new and repeat customers per year, plus a grand total row with a null year.

    `wrong_repeat_rate_on_lines` is a control metric: the repeat rate computed from lines instead of orders.
    """
    model = open_model(spark, source).for_reuse()
    lines = model.lines("year")
    orders = aggregate_by_levels(
        lines,
        YEAR_AND_TOTAL_LEVELS,
        *line_total_aggs(),
        count_distinct("order_id").alias("orders"),
    )
    activity = null_safe_join(
        orders, customer_counts(model, lines, YEAR_AND_TOTAL_LEVELS), ["level", "year"]
    )
    activity = ensure_total_row(
        activity, counts=["customers", "orders", "new_customers", "repeat_customers"]
    )
    rate_cols = {
        **build_measures(
            "orders_per_customer", "revenue_per_customer", "repeat_rate_pct"
        ),
        "pct_revenue_from_repeat": pct("repeat_revenue", "revenue"),
        "wrong_repeat_rate_on_lines": pct("multi_line_customers", "customers"),
    }
    return conform_to_schema(
        activity.withColumns(rate_cols),
        """year int, customers bigint, orders bigint, orders_per_customer double, revenue_per_customer double,
        new_customers bigint, repeat_customers bigint, repeat_rate_pct double, pct_revenue_from_repeat double,
        wrong_repeat_rate_on_lines double""",
    )


def segment_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-customer value and year-over-year growth for each market segment.

    Rows with a null year hold the lifetime totals.
    """
    model = open_model(spark, source)
    segments = activity_totals(
        model, model.lines("segment", "year"), YEAR_AND_TOTAL_LEVELS, each=["segment"]
    )
    segment_window = Window.partitionBy("level", "segment").orderBy("year")
    growth_cols = {
        "customer_growth_pct": growth_pct(
            "customers", lag("customers").over(segment_window)
        ),
        "order_growth_pct": growth_pct("orders", lag("orders").over(segment_window)),
    }
    return conform_to_schema(
        segments.withColumns(
            build_measures("margin_pct", "revenue_per_customer", "orders_per_customer")
            | growth_cols
        ),
        """segment string, year int, customers bigint, orders bigint, revenue decimal(28,4), margin_pct double,
        revenue_per_customer double, orders_per_customer double, customer_growth_pct double, order_growth_pct double""",
    )


def order_frequency_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of distinct orders per customer."""
    customers = aggregate_customer_lifetimes(open_model(spark, source))
    bands = customers.groupBy(
        label_by_lower_bound("orders", _FREQUENCY_BANDS).alias("frequency_band")
    )
    bands = bands.agg(count("*").alias("customers"), *sum_aggs("orders"))
    return bands.select(
        "frequency_band",
        "customers",
        share_pct("customers").alias("pct_of_customers"),
        "orders",
    )


def top_customers(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the customers with the highest revenue."""
    model = open_model(spark, source).for_reuse(MASKED_NAME, "segment")
    customers = model.describe(
        aggregate_customer_lifetimes(model),
        CUSTOMER,
        "customer_id",
        MASKED_NAME,
        "segment",
    )
    summary = conform_to_schema(
        customers.withColumns(build_measures("margin_pct")),
        f"""{MASKED_CUSTOMER_SCHEMA}, orders bigint, revenue decimal(28,4), profit decimal(28,4), margin_pct double,
        last_order date""",
    )
    return summary.orderBy(desc_nulls_last("revenue"), "customer_id").limit(top)


def declining_customers(
    spark: SparkSession, source: Source, year: int | None = None, fall_pct: int = 50
) -> DataFrame:
    """Return customers who stopped ordering in `year` or whose spend fell by at least `fall_pct` year over year.

    This detects partial churn, which recency scores miss because the customer still orders occasionally.
    """
    model = open_model(spark, source).for_reuse(MASKED_NAME, "segment")
    year = year or model.window.last_year
    declining_spend = (
        model.totals("customer_key", "year", years=(year - 1, year))
        .groupBy("customer_key")
        .agg(
            sum_if(f"year = {year - 1}", "revenue").alias("revenue_before"),
            null_to_zero(sum_if(f"year = {year}", "revenue")).alias("revenue_now"),
            expr(f"NOT bool_or(year = {year}) AS has_stopped"),
        )
        .filter(
            f"revenue_before > 0 AND revenue_now * 100 <= revenue_before * {100 - fall_pct}"
        )
    )
    customers = model.describe(
        declining_spend, CUSTOMER, "customer_id", MASKED_NAME, "segment"
    )
    return conform_to_schema(
        customers.withColumn(
            "decline_pct", -growth_pct("revenue_now", "revenue_before")
        ),
        f"""{MASKED_CUSTOMER_SCHEMA}, revenue_before decimal(28,4), revenue_now decimal(28,4), decline_pct double,
        has_stopped boolean""",
    )


def _aggregate_top_customers(model: SalesModel, top_pcts: Sequence[int]) -> DataFrame:
    """Aggregate each top `top_pct` percent of customers by revenue (ties broken by ID), alongside the grand totals."""
    customers = model.describe(model.totals("customer_key"), CUSTOMER, "customer_id")
    sort_cols = [desc_nulls_last("revenue"), "customer_id"]
    ranked = with_row_numbers(
        customers.select("customer_id", "revenue", "profit"), sort_cols
    )
    customer_count = ranked.count()
    rank_filters = {
        top_pct: f"position <= {customer_count * top_pct // 100}"
        for top_pct in top_pcts
    }
    agg_exprs = {
        str(top_pct): {
            "customers": f"count_if({condition})",
            "loss_making_customers": f"count_if({condition} AND profit < 0)",
            **{
                name: f"sum({name}) FILTER (WHERE {condition})"
                for name in ("revenue", "profit")
            },
            **{f"all_{name}": f"sum({name})" for name in ("revenue", "profit")},
        }
        for top_pct, condition in rank_filters.items()
    }
    return aggregate_and_unpivot(ranked, "top_pct", agg_exprs).withColumn(
        "top_pct", col("top_pct").cast("int")
    )


def revenue_concentration(
    spark: SparkSession, source: Source, top_pcts: Sequence[int] = _TOP_PCTS
) -> DataFrame:
    """Compute the revenue share of the top N percent of customers."""
    top_totals = _aggregate_top_customers(open_model(spark, source), top_pcts)
    shares = top_totals.withColumn("pct_of_revenue", pct("revenue", "all_revenue"))
    return conform_to_schema(
        shares,
        "top_pct int, customers bigint, revenue decimal(28,4), pct_of_revenue double",
    )


def profit_concentration(
    spark: SparkSession, source: Source, top_pcts: Sequence[int] = _TOP_PCTS
) -> DataFrame:
    """Compute the profit share of the top N percent of customers by revenue, and count the loss-making ones.

    Losses are included, so a share may be negative, exceed 100, or decrease as N grows.
    """
    top_totals = _aggregate_top_customers(open_model(spark, source), top_pcts)
    return conform_to_schema(
        top_totals.withColumns(
            {
                "pct_of_profit": pct("profit", "all_profit"),
                **build_measures("margin_pct"),
            }
        ),
        """top_pct int, customers bigint, profit decimal(28,4), pct_of_profit double, margin_pct double,
        loss_making_customers bigint""",
    )


def cohort_retention(
    spark: SparkSession, source: Source, horizon: int = 12
) -> DataFrame:
    """Compute the retention rate of each monthly acquisition cohort over the following months.

    Months after the reporting window show 0 and have `observable` set to false. Each customer's `collect_set` is
    bounded by the number of months in the window, regardless of their line count.
    """
    model = open_model(spark, source)
    customers = (
        model.lines("month_index")
        .groupBy("customer_key")
        .agg(
            F.min("month_index").alias("joined"),
            collect_set("month_index").alias("months"),
        )
    )
    active_counts = (
        customers.selectExpr("joined", "posexplode(months) AS (visit, month)")
        .groupBy("joined", expr("month - joined AS months_since"))
        .agg(count("*").alias("active"), expr("count_if(visit = 0) AS counted_once"))
    )
    cohort_counts = active_counts.withColumn(
        "size", F.sum("counted_once").over(Window.partitionBy("joined"))
    )
    cohort_size = F.max("size").over(Window.partitionBy("joined"))
    retention = fill_missing_steps(
        cohort_counts, ["joined"], "months_since", horizon + 1
    ).select(
        month_label(model.window, "joined").alias("cohort"),
        "months_since",
        cohort_size.alias("cohort_size"),
        null_to_zero("active").alias("active"),
        pct(null_to_zero("active"), cohort_size).alias("retention_pct"),
        expr(f"joined + months_since < {model.window.months} AS observable"),
    )
    retention = pin(retention)
    require(
        retention.filter("months_since = 0 AND active <> cohort_size").isEmpty(),
        "a cohort doesn't start at 100%",
    )
    return retention


def cohort_quality(
    spark: SparkSession,
    source: Source,
    windows: Sequence[tuple[str, str]] = _ACQUISITION_WINDOWS,
) -> DataFrame:
    """Compute customer lifetime value by acquisition year and for each of the given month ranges.

    Later cohorts have had less time to order, so `orders_per_month_exposed` normalises by tenure.
    """
    model = open_model(spark, source)
    customers = aggregate_customer_lifetimes(model).withColumn(
        "date_key", col("first_order")
    )
    window_labels = (
        when(col("year_month").between(start, end), f"{start}..{end}")
        for start, end in windows
    )
    cohort_labels = array_compact(array(col("year").cast("string"), *window_labels))
    tenure_months = greatest(
        datediff(lit(model.window.last_day), "first_order") / _DAYS_PER_MONTH, lit(1.0)
    )
    return (
        with_date_attributes(customers, model.window, "year", "year_month")
        .withColumn("cohort", explode(cohort_labels))
        .groupBy("cohort")
        .agg(
            count("*").alias("customers"),
            avg("orders").alias("avg_lifetime_orders"),
            ratio(F.sum("revenue"), count("revenue")).alias("avg_lifetime_revenue"),
            pct(expr("count_if(orders > 1)"), count("*")).alias("pct_who_reordered"),
            avg(col("orders") / tenure_months).alias("orders_per_month_exposed"),
        )
    )
