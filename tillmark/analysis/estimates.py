"""Approximate aggregates from fixed-size sketches, for when exact ones are too costly. Not used for reconciliation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tillmark.operators.frames import conform_to_schema
from tillmark.policy import SKETCH_LOG2_BUCKETS
from tillmark.star.calendar import month_label
from tillmark.star.model import Source, open_model

_QUANTILES = tuple(
    Decimal(quantile) for quantile in ("0.25", "0.50", "0.75", "0.90", "0.99")
)

# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct orders and customers per region, category and month, plus trailing 12-month customers.

    Only HyperLogLog sketches are shuffled, and the trailing count merges monthly sketches to avoid rescanning lines.
    """
    group_cols = ("region", "category", "month_index")
    model = open_model(spark, source)
    monthly_sketches = (
        model.lines(*group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("lines"),
            hll_sketch_estimate(hll_sketch_agg("order_id", SKETCH_LOG2_BUCKETS)).alias(
                "orders_estimate"
            ),
            hll_sketch_agg("customer_key", SKETCH_LOG2_BUCKETS).alias("customers"),
        )
    )
    trailing_window = (
        Window.partitionBy("region", "category")
        .orderBy("month_index")
        .rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "region",
        "category",
        month_label(model.window).alias("year_month"),
        "lines",
        "orders_estimate",
        hll_sketch_estimate("customers").alias("customers_estimate"),
        hll_sketch_estimate(hll_union_agg("customers").over(trailing_window)).alias(
            "customers_12m_estimate"
        ),
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, quantiles: Sequence[Decimal] = _QUANTILES
) -> DataFrame:
    """Estimate order value quantiles per year and region without sorting the orders."""
    lines = (
        open_model(spark, source).lines("year", "region").filter("sales IS NOT NULL")
    )
    orders = lines.groupBy("year", "region", "order_id").agg(
        F.sum("sales").cast("double").alias("value")
    )
    estimates = percentile_approx(
        "value", [float(quantile) for quantile in quantiles], _QUANTILE_ACCURACY
    )
    summary = orders.groupBy("year", "region").agg(
        count("*").alias("orders"), estimates.alias("estimates")
    )
    quantile_cols = explode(map_from_arrays(lit(list(quantiles)), "estimates")).alias(
        "quantile", "order_value"
    )
    return conform_to_schema(
        summary.select("*", quantile_cols),
        "year int, region string, quantile decimal(4,2), orders bigint, order_value double",
    )
