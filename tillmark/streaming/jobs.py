"""Structured Streaming jobs.

Each `start_` function takes streams of raw rows and maintains tables at `output`; the function after it reads the
result. Restarting a job with the same `output` resumes where it stopped. Rows dated outside the reporting `window`
are excluded from the clean lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillmark.analysis.discounts import breakeven_caps
from tillmark.functions.arithmetic import null_to_zero
from tillmark.functions.measures import build_measures, repricing_gain, sum_aggs
from tillmark.functions.parsing import read_money
from tillmark.operators.blocks import use_small_splits
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import conform_to_schema, union_all
from tillmark.operators.joins import lookup, pinned_lookup
from tillmark.operators.lineage import pin
from tillmark.policy import DEEP_DISCOUNT, DEFAULT_WINDOW, ReportingWindow
from tillmark.session import setting
from tillmark.sources.merge import in_key_ranges, rows_with_keys, upsert
from tillmark.sources.staging import LOAD_COLUMNS
from tillmark.sources.warehouse import Warehouse
from tillmark.star.cleaning import (
    classify_orders,
    clean_lines,
    rejected_rows,
    clean_return_notices,
)
from tillmark.star.dimensions import PRODUCT
from tillmark.star.model import Source, open_model
from tillmark.star.tables import ORDERS_CLEAN, REJECTED
from tillmark.streaming.arrivals import deliver

DAILY_SALES = "daily_sales"
RETURNED_ORDERS = "returned_orders"
WAITING_NOTICES = "waiting_notices"
ORDER_PARTS = "order_parts"
CAP_BREACHES = "cap_breaches"

# Each task pre-aggregates to one row per day and region, so a few partitions suffice for any volume.
_DAILY_STATE_PARTITIONS = 4

_ORDER_KEY = ["order_id"]
_ORDER_TOTALS_SCHEMA = """order_id string, order_date date, order_lines bigint, order_sales decimal(28,4),
    order_profit decimal(28,4), notices bigint"""


def start_clean_orders(
    orders: DataFrame,
    output: str,
    every: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Append valid rows to the clean orders table and invalid rows, with their reject reason, to the quarantine."""

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        batch.persist()
        outputs = [
            (ORDERS_CLEAN, clean_lines(batch, *LOAD_COLUMNS)),
            (REJECTED, rejected_rows(batch, *LOAD_COLUMNS)),
        ]
        run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.append, table.name, df, table.grain)
                for table, df in outputs
            ],
        )
        batch.unpersist()

    return deliver(classify_orders(orders, window), output, write_batch, every)


def load_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count and total sales per load and outcome (clean or the reject reason)."""
    warehouse = Warehouse(spark, output)
    clean = warehouse.read(ORDERS_CLEAN.name).selectExpr(
        "load_id", "'clean' AS outcome", "sales"
    )
    rejected = warehouse.read(REJECTED.name).select(
        "load_id", "reject_reason", read_money("sales")
    )
    return (
        clean.union(rejected)
        .groupBy("load_id", "outcome")
        .agg(
            count("*").alias("row_count"),
            F.sum("sales").cast("decimal(28,4)").alias("sales_total"),
        )
    )


def start_daily_sales(
    orders: DataFrame,
    output: str,
    every: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Maintain running totals per order date and region.

    Late rows update the totals for their order date. State size is bounded by the dates in the reporting window.
    """
    group_keys = ["order_date", "region"]
    totals = (
        clean_lines(classify_orders(orders, window))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("sales").alias("revenue"),
            *sum_aggs("profit", "discount_value"),
            count_if(col("discount") >= DEEP_DISCOUNT).alias("deep_discount_lines"),
        )
    )
    daily_totals = conform_to_schema(
        totals.withColumns(build_measures("margin_pct")),
        """order_date date, region string, lines bigint, units bigint, revenue decimal(28,4), profit decimal(28,4),
        discount_value decimal(28,4), margin_pct double, deep_discount_lines bigint""",
    )

    def upsert_batch(warehouse: Warehouse, updates: DataFrame) -> None:
        upsert(
            warehouse,
            DAILY_SALES,
            updates,
            group_keys,
            "One row per order date and region.",
        )

    with setting(
        orders.sparkSession,
        "spark.sql.shuffle.partitions",
        str(_DAILY_STATE_PARTITIONS),
    ):
        return deliver(daily_totals, output, upsert_batch, every)


def daily_sales(spark: SparkSession, output: str) -> DataFrame:
    return Warehouse(spark, output).read(DAILY_SALES)


def _aggregate_order_totals(df: DataFrame) -> DataFrame:
    """Aggregate order lines, return notices or previous totals into one row per order."""
    totals = df.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        *sum_aggs("order_lines", "order_sales", "order_profit", "notices"),
    )
    return conform_to_schema(totals, _ORDER_TOTALS_SCHEMA)


def _match_returns(warehouse: Warehouse, batch: DataFrame) -> None:
    def read_stored_totals(orders: DataFrame, *tables: str) -> DataFrame:
        matches = (
            rows_with_keys(warehouse, name, orders.select(_ORDER_KEY))
            for name in tables
            if name in warehouse.tables
        )
        return union_all([orders.limit(0), *(df.drop("folder") for df in matches)])

    batch_totals = pin(_aggregate_order_totals(batch))
    already_notified = pin(
        read_stored_totals(batch_totals, RETURNED_ORDERS, WAITING_NOTICES)
    )
    newly_notified = pin(
        batch_totals.filter("notices > 0").join(already_notified, "order_id", "anti")
    )
    orders = pin(
        _aggregate_order_totals(
            union_all(
                [
                    batch_totals,
                    already_notified,
                    read_stored_totals(newly_notified, ORDER_PARTS),
                ]
            )
        )
    )
    matched = orders.filter("notices > 0 AND order_lines > 0")
    waiting = orders.filter("order_lines = 0")
    without_notice = in_key_ranges(orders.filter("notices = 0"), _ORDER_KEY)
    previously_waiting = already_notified.filter("order_lines = 0")
    writers = [
        partial(
            upsert,
            warehouse,
            RETURNED_ORDERS,
            matched,
            _ORDER_KEY,
            "One row per returned order.",
        ),
        partial(
            upsert,
            warehouse,
            WAITING_NOTICES,
            waiting,
            _ORDER_KEY,
            "Noticed orders without a line.",
            previously_waiting,
        ),
        partial(
            warehouse.append,
            ORDER_PARTS,
            without_notice,
            "Each batch's orders that had no notice.",
            in_parts=True,
        ),
    ]
    run_concurrently(warehouse.spark, writers)


def start_returned_orders(
    orders: DataFrame,
    returns: DataFrame,
    output: str,
    every: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Maintain one row per order that has both a clean line and a return notice, regardless of arrival order.

    The query is stateless, so it needs no watermark and accepts arbitrarily late data. Totals for orders without a
    notice are appended to `ORDER_PARTS`, which is read only when an order's first notice arrives. Unmatched notices
    are buffered in `WAITING_NOTICES` until a matching line arrives.
    """
    lines = clean_lines(classify_orders(orders, window)).selectExpr(
        "order_id",
        "order_date",
        "1 AS order_lines",
        "sales AS order_sales",
        "profit AS order_profit",
        "0 AS notices",
    )
    notices = clean_return_notices(returns).selectExpr(
        "order_id", "0 AS order_lines", "1 AS notices"
    )
    return deliver(
        lines.unionByName(notices, allowMissingColumns=True),
        output,
        _match_returns,
        every,
    )


def returned_order_totals(spark: SparkSession, output: str) -> DataFrame:
    return Warehouse(spark, output).read(RETURNED_ORDERS)


def get_product_caps(
    spark: SparkSession, source: Source, breakeven: DataFrame | None = None
) -> DataFrame:
    """Return the sub-category and break-even cap of each product that has both.

    Pass published caps as `breakeven` to avoid recomputing them.
    """
    model = open_model(spark, source)
    caps = (breakeven_caps(spark, model) if breakeven is None else breakeven).select(
        "sub_category", "breakeven_cap"
    )
    products = model.members(PRODUCT, "product_id", "sub_category").drop(PRODUCT.key)
    with use_small_splits(spark):
        join_inputs = run_concurrently(
            spark,
            [partial(pin, products), partial(pinned_lookup, caps, ["sub_category"])],
        )
    return lookup(*join_inputs).dropna()


def start_cap_breaches(
    orders: DataFrame,
    caps: DataFrame,
    output: str,
    every: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Record incoming lines whose discount exceeds their product's cap, as returned by `get_product_caps`.

    The caps stay fixed while the job runs. Each micro-batch appends its own breaches, so the job is stateless.
    Lines discounted at or below the minimum cap can't breach any cap, so they are filtered out before the join.
    """
    caps_lookup = pinned_lookup(caps, ["product_id"])
    min_cap = caps_lookup.table.agg(F.min("breakeven_cap")).first()[0] or 0

    def append_breaches(warehouse: Warehouse, lines: DataFrame) -> None:
        breaches = (
            lookup(lines, caps_lookup)
            .filter("discount > breakeven_cap")
            .groupBy("order_id", "sub_category", "breakeven_cap")
            .agg(
                count("*").alias("lines_above_cap"),
                F.max("discount").alias("max_discount"),
                null_to_zero(F.sum(repricing_gain(col("breakeven_cap")))).alias(
                    "recoverable_gain"
                ),
            )
        )
        warehouse.append(
            CAP_BREACHES,
            breaches,
            "The breaches found in each batch, by order and sub-category.",
        )

    discounted = clean_lines(classify_orders(orders, window)).filter(
        col("discount") > max(min_cap, 0)
    )
    required_columns = (
        "order_id",
        "product_id",
        "discount",
        "discount_value",
        "gross_list_value",
    )
    return deliver(discounted.select(*required_columns), output, append_breaches, every)


def cap_breaches(spark: SparkSession, output: str) -> DataFrame:
    """Return the breaches by order and sub-category, aggregated across all micro-batches so far."""
    grouped = (
        Warehouse(spark, output)
        .read(CAP_BREACHES)
        .groupBy("order_id", "sub_category", "breakeven_cap")
    )
    return conform_to_schema(
        grouped.agg(
            *sum_aggs("lines_above_cap", "recoverable_gain"),
            F.max("max_discount").alias("max_discount"),
        ),
        """order_id string, sub_category string, breakeven_cap decimal(4,2), lines_above_cap bigint,
        max_discount decimal(6,4), recoverable_gain decimal(30,6)""",
    )
