"""Measures precomputed for every slicer combination in the report, so dashboards only need to look up rows."""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lit

from tillmark.analysis.grains import (
    customer_counts,
    order_counts,
    order_totals,
    returned_totals,
)
from tillmark.analysis.targets import actuals_and_targets
from tillmark.functions.arithmetic import ratio
from tillmark.functions.measures import (
    STANDARD_FORMULAS,
    build_measures,
    discount_aggs,
    line_total_aggs,
    lost_orders_profit_agg,
    rollup_aggs,
    sum_aggs,
)
from tillmark.operators.frames import conform_to_schema
from tillmark.operators.grouping import (
    GroupingLevels,
    aggregate_by_levels,
    fill_missing_steps,
)
from tillmark.operators.joins import null_safe_join
from tillmark.policy import FLAT_CAP, SURVIVAL_RATE
from tillmark.reporting.catalogue import FORMULAS
from tillmark.star.calendar import month_label
from tillmark.star.model import SalesModel, Source, open_model

_CUBE_COLUMNS = ("year", "region", "category", "segment")
_SLICER_LEVELS = {
    "total": [],
    "year": ["year"],
    "region": ["region"],
    "year_region": ["year", "region"],
}


def _cube_levels(*columns: str) -> GroupingLevels:
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    return {",".join(subset) or "total": subset for subset in subsets}


def _count_cube_customers(model: SalesModel, lines_df: DataFrame) -> DataFrame:
    """Count customers at each cube level.

    Each customer has one segment, so counts are additive across segments and only half the levels need
    customer-level data.
    """
    other_columns = [name for name in _CUBE_COLUMNS if name != "segment"]
    levels = {
        level: [*columns, "segment"]
        for level, columns in _cube_levels(*other_columns).items()
    }
    segment_df = customer_counts(model, lines_df, levels)
    count_aggs = sum_aggs("customers", "repeat_customers", "new_customers")
    segment_df = segment_df.withColumnRenamed("level", "rest")
    rollup_df = aggregate_by_levels(
        segment_df, _cube_levels("segment"), *count_aggs, each=["rest", *other_columns]
    )
    level = expr(
        "if(level = 'segment', concat_ws(',', nullif(rest, 'total'), level), rest)"
    )
    return rollup_df.withColumn("level", level).drop("rest")


def measure_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact base, ratio, return and customer measures for a cube of year, region, category and segment.

    Amounts, orders and customers are each pre-aggregated to their own finest grain before being rolled up to the
    sixteen grouping levels.
    """
    levels = _cube_levels(*_CUBE_COLUMNS)
    join_keys = ["level", *_CUBE_COLUMNS]
    model = open_model(spark, source).for_reuse(*_CUBE_COLUMNS, "is_returned")
    lines_df = model.lines(*_CUBE_COLUMNS, "is_returned")
    base_totals_df = lines_df.groupBy(*_CUBE_COLUMNS, "is_returned").agg(
        *line_total_aggs()
    )
    amounts_df = aggregate_by_levels(
        base_totals_df, levels, *rollup_aggs(), *returned_totals()
    )
    cube_df = null_safe_join(
        null_safe_join(amounts_df, order_counts(model, lines_df, levels), join_keys),
        _count_cube_customers(model, lines_df),
        join_keys,
    )
    return conform_to_schema(
        cube_df.withColumns(build_measures(*STANDARD_FORMULAS)).withColumnRenamed(
            "level", "grouped_by"
        ),
        """grouped_by string, year int, region string, category string, segment string, lines bigint, orders bigint,
        customers bigint, units bigint, revenue decimal(28,4), profit decimal(28,4), discount_value decimal(28,4),
        gross_list_value decimal(28,4), margin_pct double, aov double, avg_lines_per_order double,
        avg_order_profit double, revenue_per_customer double, orders_per_customer double,
        weighted_discount_pct double, avg_discount_pct double, returned_orders bigint, return_rate_pct double,
        net_revenue decimal(28,4), net_profit decimal(28,4), net_margin_pct double, repeat_customers bigint,
        repeat_rate_pct double, new_customers bigint""",
    )


def time_intelligence_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute prior-year, year-to-date and rolling measures for each region, sub-category and calendar month.

    `daily_revenue_avg_3m` averages over days with sales, whereas the monthly trend averages over months.
    """
    series_keys = ["region", "sub_category"]
    model = open_model(spark, source)
    daily_df = model.totals(*series_keys, "month_index", "date_key")
    monthly_df = daily_df.groupBy(*series_keys, "month_index").agg(
        *sum_aggs("revenue", "profit"), count("revenue").alias("days")
    )
    series_window = Window.partitionBy(*series_keys).orderBy("month_index")
    ytd_window = Window.partitionBy(*series_keys, expr("month_index div 12")).orderBy(
        "month_index"
    )
    rolling_3m_window = series_window.rowsBetween(-2, 0)
    time_series_df = fill_missing_steps(
        monthly_df, series_keys, "month_index", model.window.months
    ).withColumns(
        {
            "year_month": month_label(model.window),
            "revenue_ly": lag("revenue", 12).over(series_window),
            "profit_ly": lag("profit", 12).over(series_window),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
            "revenue_rolling_12m": F.sum("revenue").over(
                series_window.rowsBetween(-11, 0)
            ),
            "daily_revenue_avg_3m": ratio(
                F.sum("revenue").over(rolling_3m_window),
                F.sum("days").over(rolling_3m_window),
            ),
        }
    )
    margin_measures = ("margin_pct", "margin_ly_pct", "margin_change_pp", "kpi_colour")
    return conform_to_schema(
        time_series_df.withColumns(
            build_measures(
                *margin_measures,
                "revenue_yoy",
                "revenue_yoy_pct",
                "profit_yoy_pct",
                formulas=FORMULAS,
            )
        ),
        """region string, sub_category string, year_month string, revenue decimal(28,4), profit decimal(28,4),
        margin_pct double, revenue_ly decimal(28,4), profit_ly decimal(28,4), margin_ly_pct double,
        revenue_yoy decimal(28,4), revenue_yoy_pct double, profit_yoy_pct double, margin_change_pp double,
        revenue_ytd decimal(28,4), revenue_rolling_12m decimal(28,4), daily_revenue_avg_3m double, kpi_colour string""",
    )


def report_margin_recovery_page(
    spark: SparkSession,
    source: Source,
    discount_cap: Decimal = FLAT_CAP,
    survival_rate: Decimal = SURVIVAL_RATE,
) -> DataFrame:
    """Compute the KPI cards and the discount cap's profit recovery range for each year and region selection."""
    model = open_model(spark, source)
    lines_df = model.lines("year", "region")
    totals_df = order_totals(
        model,
        lines_df,
        _SLICER_LEVELS,
        per_order=[*discount_aggs(discount_cap), F.max("discount").alias("deepest")],
        per_group=[
            *sum_aggs(
                "revenue_at_30_plus",
                "profit_at_30_plus",
                "profit_at_50_plus",
                "recovery_upper",
            ),
            lost_orders_profit_agg(discount_cap),
        ],
    )
    card_measures = (
        "margin_pct",
        "weighted_discount_pct",
        "return_rate_pct",
        "pct_revenue_deep",
        "data_through",
    )
    measures = build_measures(
        *card_measures,
        "recovery_at_survival",
        "breakeven_survival_rate_pct",
        formulas=FORMULAS,
    )
    parameters = {
        "survival_rate": lit(survival_rate),
        "calendar_end": lit(model.window.last_day),
    }
    return conform_to_schema(
        totals_df.withColumns(parameters).withColumns(measures),
        """level string, year int, region string, revenue decimal(28,4), profit decimal(28,4), margin_pct double,
        weighted_discount_pct double, return_rate_pct double, revenue_at_30_plus decimal(28,4),
        profit_at_30_plus decimal(28,4), profit_at_50_plus decimal(28,4), pct_revenue_deep double,
        recovery_upper decimal(30,6), recovery_lower decimal(28,4), recovery_at_survival double,
        breakeven_survival_rate_pct double, data_through string""",
    )


def report_region_page(spark: SparkSession, source: Source) -> DataFrame:
    """Build the regional scorecard against targets, with a company total, per year and for all years (null year).

    Targets are included for every calendar year of any region that has ever had sales. Revenue is included whether
    or not it has a matching target.
    """
    has_sales = count("lines").over(Window.partitionBy("region")) > 0
    model = open_model(spark, source)
    yearly_df = actuals_and_targets(model).withColumn("has_traded", has_sales)
    yearly_df = yearly_df.filter(
        f"has_traded AND year BETWEEN {model.window.first_year} AND {model.window.last_year}"
    )
    totals_df = aggregate_by_levels(
        yearly_df,
        _SLICER_LEVELS,
        *sum_aggs("lines", "revenue", "profit", "revenue_target"),
    )
    level = expr("if(level IN ('total', 'year'), 'company', 'region')")
    scorecard_df = totals_df.filter("lines > 0").withColumns(
        {
            **build_measures(
                "margin_pct",
                "attainment_pct",
                "target_variance",
                "target_status",
                formulas=FORMULAS,
            ),
            "revenue_all_regions": F.sum("revenue").over(
                Window.partitionBy("level", "year")
            ),
            "level": level,
        }
    )
    return conform_to_schema(
        scorecard_df.withColumnsRenamed(
            {"target_variance": "variance", "target_status": "status"}
        ),
        """level string, year int, region string, revenue decimal(28,4), margin_pct double,
        revenue_all_regions decimal(28,4), revenue_target decimal(26,2), attainment_pct double,
        variance decimal(28,4), status string""",
    )
