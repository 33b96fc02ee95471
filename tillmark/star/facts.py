"""The order line and return fact tables. Their grains differ, so combine them only after aggregation, never by row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, get, lit, split

from tillmark.sources.warehouse import PARTITION_COLUMN

AMOUNTS = (
    "sales",
    "quantity",
    "discount",
    "profit",
    "gross_list_value",
    "discount_value",
)

LINE_FACT_COLUMNS = (
    "order_line_key",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "geography_key",
    "ship_date",
    "ship_mode",
    "ship_date_invalid",
    *AMOUNTS,
    "is_loss_making",
    "is_returned",
)

# Denormalized onto the order line fact. These low-cardinality columns compress well in Parquet and let most
# analyses avoid joining a dimension that may be too large to broadcast.
DENORMALIZED_ATTRIBUTES = ("region", "segment", "category", "sub_category")

# Whole days are added to a fact partition until it reaches this many lines. High-volume days get their own
# partition, while sparse late-arriving lines share one.
LINES_PER_PARTITION = 50_000

_ORDER_KEYS = ("date_key", "customer_key", "geography_key")
_ORDER_TOTALS = {
    "order_lines": "bigint",
    "order_sales": "decimal(28,4)",
    "order_profit": "decimal(28,4)",
    "order_quantity": "bigint",
}


def date_runs(days: DataFrame) -> Column:
    """Return an expression mapping `date_key` to its partition's start date. `days` holds the date of each line."""
    daily_counts = sorted(days.toDF("day").groupBy("day").count().collect())
    if not daily_counts:
        return col("date_key")
    min_date = daily_counts[0].day
    start_offsets = []
    partition_size = LINES_PER_PARTITION
    for day, count in daily_counts:
        offset = (day - min_date).days
        if partition_size >= LINES_PER_PARTITION:
            start_offset, partition_size = offset, 0
        start_offsets += [start_offset] * (offset + 1 - len(start_offsets))
        partition_size += count
    start_offsets_col = split(lit(",".join(map(str, start_offsets))), ",").cast(
        "array<int>"
    )
    return date_add(
        lit(min_date), get(start_offsets_col, datediff("date_key", lit(min_date)))
    )


def partition_by_date(facts_df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add the partition column and sort by date, so date filters can skip data and updates rewrite few files."""
    return facts_df.withColumn(PARTITION_COLUMN, partition_expr).sortWithinPartitions(
        PARTITION_COLUMN, "date_key"
    )


def to_partial_return_facts(fact_lines_df: DataFrame) -> DataFrame:
    """Convert each returned line to a partial return fact covering only that line."""
    return fact_lines_df.filter("is_returned").selectExpr(
        "order_id",
        *_ORDER_KEYS,
        "1L AS order_lines",
        "sales AS order_sales",
        "profit AS order_profit",
        "quantity AS order_quantity",
    )


def return_facts(partial_facts_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Aggregate partial facts to one row per returned order, then join the return status.

    An existing return fact is also a valid partial fact, which is how late-arriving lines are merged into it.
    """
    orders_df = partial_facts_df.groupBy("order_id").agg(
        *(F.min(key).alias(key) for key in _ORDER_KEYS),
        *(
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in _ORDER_TOTALS.items()
        ),
    )
    return orders_df.join(returns_df, "order_id")
