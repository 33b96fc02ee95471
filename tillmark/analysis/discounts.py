"""Discount analytics: discount levels, their cost, and the break-even discount of each sub-category."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    struct,
    when,
)

from tillmark.functions.arithmetic import null_to_zero, pct, ratio, share_pct, sum_if
from tillmark.functions.bands import (
    floor_band,
    nearest_band,
    policy_level,
    ten_point_band,
)
from tillmark.functions.measures import (
    build_measures,
    line_total_aggs,
    rollup_aggs,
    year_pivot_aggs,
)
from tillmark.operators.frames import conform_to_schema
from tillmark.operators.grouping import (
    YEAR_AND_TOTAL_LEVELS,
    aggregate_by_levels,
    ensure_total_row,
)
from tillmark.policy import (
    APPROVAL_CEILING,
    DEEP_DISCOUNT,
    MIN_BAND_LINES,
    MIN_TEN_POINT_BAND_LINES,
)
from tillmark.sources.warehouse import publish_table
from tillmark.star.model import Source, open_model

BREAKEVEN_CAPS = "subcategory_breakeven"
FULL_PRICE_LABEL = "sold at full price"


def _aggregate_discounts_by_period(
    spark: SparkSession, source: Source, period_col: str
) -> DataFrame:
    discount_totals = open_model(spark, source).totals(period_col, "discount")
    is_deep_discount = f"discount >= {DEEP_DISCOUNT}"
    period_totals = discount_totals.groupBy(period_col).agg(
        *rollup_aggs(),
        pct(null_to_zero(sum_if("discount = 0", "lines")), F.sum("lines")).alias(
            "pct_lines_no_discount"
        ),
        pct(null_to_zero(sum_if(is_deep_discount, "lines")), F.sum("lines")).alias(
            "pct_lines_50pct_plus"
        ),
        pct(sum_if(is_deep_discount, "revenue"), F.sum("revenue")).alias(
            "pct_revenue_50pct_plus"
        ),
    )
    return period_totals.withColumns(
        build_measures("avg_discount_pct", "weighted_discount_pct")
    ).selectExpr(
        period_col,
        "avg_discount_pct",
        "weighted_discount_pct",
        "CAST(discount_value AS decimal(28,4)) AS discount_dollars",
        "pct_lines_no_discount",
        "pct_lines_50pct_plus",
        "pct_revenue_50pct_plus",
    )


def discount_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly discount metrics, including the average rate per line and the rate weighted by list value."""
    return _aggregate_discounts_by_period(spark, source, "year")


def discount_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly discount metrics, to distinguish gradual drift from a step change."""
    return _aggregate_discounts_by_period(spark, source, "year_month")


def margin_by_discount_band(
    spark: SparkSession, source: Source, min_lines: int = MIN_TEN_POINT_BAND_LINES
) -> DataFrame:
    """Compute margin by policy level and by ten-point discount band, excluding bands below `min_lines` lines."""
    discount_totals = (
        open_model(spark, source).totals("discount").filter("discount IS NOT NULL")
    )
    banded = discount_totals.withColumns(
        {"ten_point_band": ten_point_band(), "policy_level": policy_level()}
    )
    band_totals = (
        aggregate_by_levels(
            banded,
            {"ten_point": ["ten_point_band"], "level": ["policy_level"]},
            *rollup_aggs(),
        )
        .selectExpr(
            "*", "level AS scheme", "coalesce(ten_point_band, policy_level) AS band"
        )
        .filter(f"scheme = 'level' OR lines >= {min_lines}")
    )
    return conform_to_schema(
        band_totals.withColumns(
            {
                **build_measures("margin_pct"),
                "pct_of_lines": share_pct("lines", "scheme"),
            }
        ),
        """scheme string, band string, lines bigint, pct_of_lines double, revenue decimal(28,4),
        profit decimal(28,4), margin_pct double""",
    )


def discount_band_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume and margin per five-point band, yearly and overall. A spike suggests an approval ceiling."""
    discount_totals = (
        open_model(spark, source)
        .totals("year", "discount")
        .filter("discount IS NOT NULL")
    )
    banded = discount_totals.withColumn("discount_band", floor_band())
    band_totals = aggregate_by_levels(
        banded, YEAR_AND_TOTAL_LEVELS, *rollup_aggs(), each=["discount_band"]
    )
    return conform_to_schema(
        band_totals.withColumns(build_measures("margin_pct")),
        """discount_band decimal(4,2), year int, lines bigint, revenue decimal(28,4), profit decimal(28,4),
        margin_pct double""",
    )


def deep_discount_cost(
    spark: SparkSession, source: Source, at_least: Decimal = DEEP_DISCOUNT
) -> DataFrame:
    """Aggregate revenue, profit and discount value of deeply discounted lines overall, by year and by sub-category."""
    model = open_model(spark, source)
    deep_discount_lines = model.lines("year", "sub_category").filter(
        col("discount") >= at_least
    )
    levels = {"total": [], "year": ["year"], "sub_category": ["sub_category"]}
    costs = aggregate_by_levels(
        deep_discount_lines,
        levels,
        *line_total_aggs(),
        count_distinct("order_id").alias("orders_affected"),
    )
    costs = ensure_total_row(costs, counts=["lines", "orders_affected"]).withColumns(
        {
            **build_measures("margin_pct"),
            "profit_per_year_avg": when(
                col("level") != "year", ratio("profit", lit(len(model.window.years)))
            ),
            "discount_given_away": col("discount_value"),
        }
    )
    return conform_to_schema(
        costs,
        """level string, year int, sub_category string, lines bigint, orders_affected bigint, revenue decimal(28,4),
        profit decimal(28,4), margin_pct double, profit_per_year_avg double, discount_given_away decimal(28,4)""",
    )


def deep_discount_by_subcategory(
    spark: SparkSession, source: Source, at_least: Decimal = DEEP_DISCOUNT
) -> DataFrame:
    """Aggregate deeply discounted lines by sub-category, skipping the expensive distinct order count."""
    deep_discount_lines = (
        open_model(spark, source)
        .lines("sub_category")
        .filter(col("discount") >= at_least)
    )
    totals = deep_discount_lines.groupBy("sub_category").agg(*line_total_aggs())
    return conform_to_schema(
        totals,
        "sub_category string, lines bigint, revenue decimal(28,4), profit decimal(28,4)",
    )


def _compute_band_margins(
    spark: SparkSession, source: Source, band_expr: Column, min_lines: int
) -> DataFrame:
    """Compute totals and margin per sub-category and band. Drop low-volume bands, as noise can flip their sign."""
    band_totals = open_model(spark, source).totals(
        "sub_category", discount_band=band_expr
    )
    return band_totals.filter(
        f"discount_band IS NOT NULL AND lines >= {min_lines}"
    ).withColumns(build_measures("margin_pct"))


def discount_band_grid(
    spark: SparkSession, source: Source, min_lines: int = MIN_BAND_LINES
) -> DataFrame:
    """Compute margin by sub-category and nearest five-point discount band."""
    return conform_to_schema(
        _compute_band_margins(spark, source, nearest_band(), min_lines),
        "sub_category string, discount_band decimal(4,2), lines bigint, revenue decimal(28,4), margin_pct double",
    )


def _find_margin_cliffs(band_margins: DataFrame) -> DataFrame:
    band_window = Window.partitionBy("sub_category").orderBy("discount_band")
    return (
        band_margins.withColumn(
            "shallower", lag(struct("discount_band", "margin_pct")).over(band_window)
        )
        .filter("margin_pct < 0 AND shallower.margin_pct >= 0")
        .selectExpr(
            "sub_category",
            "shallower.discount_band AS last_profitable_discount",
            "discount_band AS first_lossmaking_discount",
            "shallower.margin_pct AS margin_at_last_profitable_pct",
            "margin_pct AS margin_at_first_lossmaking_pct",
            "lines AS lines_in_lossmaking_band",
        )
    )


def margin_cliff(
    spark: SparkSession, source: Source, min_lines: int = MIN_BAND_LINES
) -> DataFrame:
    """Find the discount at which each sub-category's margin turns negative, for use as a policy threshold."""
    return _find_margin_cliffs(
        _compute_band_margins(spark, source, nearest_band(), min_lines)
    )


def margin_cliff_sensitivity(
    spark: SparkSession, source: Source, min_lines: int = 50
) -> DataFrame:
    """Recompute the margin cliffs with discounts rounded down and a lower minimum line count per band.

    A cliff that also appears in `margin_cliff` isn't an artefact of the band boundaries.
    """
    return _find_margin_cliffs(
        _compute_band_margins(spark, source, floor_band(), min_lines)
    )


def breakeven_caps(
    spark: SparkSession,
    source: Source,
    min_lines: int = MIN_BAND_LINES,
    fallback: Decimal = APPROVAL_CEILING,
) -> DataFrame:
    """Find each sub-category's highest discount band that breaks even, and summarise its loss-making bands."""
    caps = (
        _compute_band_margins(spark, source, nearest_band(), min_lines)
        .groupBy("sub_category")
        .agg(
            expr(
                "max(discount_band) FILTER (WHERE margin_pct >= 0) AS highest_profitable_band"
            ),
            expr(
                "min(discount_band) FILTER (WHERE margin_pct < 0) AS first_negative_band"
            ),
            expr("count_if(margin_pct < 0) AS negative_bands"),
            count("*").alias("bands_observed"),
        )
    )
    return conform_to_schema(
        caps.withColumn(
            "breakeven_cap", coalesce("highest_profitable_band", lit(fallback))
        ),
        """sub_category string, breakeven_cap decimal(4,2), highest_profitable_band decimal(4,2),
        first_negative_band decimal(4,2), negative_bands bigint, bands_observed bigint""",
    )


def subcategory_breakeven(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the break-even caps to `output` for reuse by the policy jobs and the breach monitor."""
    return publish_table(
        breakeven_caps(spark, source),
        output,
        BREAKEVEN_CAPS,
        "One break-even cap per sub-category.",
    )


def full_price_erosion(
    spark: SparkSession,
    source: Source,
    start: int | None = None,
    end: int | None = None,
    benchmark: str = "South",
) -> DataFrame:
    """Compare the margin change on full-price sales, which a discount cap can't fix, with that on discounted sales.

    `gap_value` is the profit a region would gain by matching the benchmark region's full-price margin.
    """
    bucket = when(col("discount") == 0, FULL_PRICE_LABEL).when(
        col("discount") > 0, "sold at a discount"
    )
    model = open_model(spark, source)
    start, end = model.window.span(start, end)
    totals = model.totals("year", "region", years=(start, end), bucket=bucket).filter(
        "bucket IS NOT NULL"
    )
    pivoted = aggregate_by_levels(
        totals,
        {"company": [], "region": ["region"]},
        *year_pivot_aggs(start, end),
        each=["bucket"],
    )
    end_margin = col(f"margin_{end}_pct")
    benchmark_margin = F.max(when(col("region") == benchmark, end_margin)).over(
        Window.partitionBy("level", "bucket")
    )
    gap_value = when(
        col("bucket") == FULL_PRICE_LABEL,
        col(f"revenue_{end}") * (benchmark_margin - end_margin) / 100,
    )
    return conform_to_schema(
        pivoted.withColumns(
            {
                "change_pp": end_margin - col(f"margin_{start}_pct"),
                "gap_value": gap_value,
            }
        ),
        f"""level string, region string, bucket string, margin_{start}_pct double, margin_{end}_pct double,
        change_pp double, revenue_{end} decimal(28,4), gap_value double""",
    )
