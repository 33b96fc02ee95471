"""Type casting and cleaning of the raw feeds.

Data quality issues are handled in one of three ways: the value is repaired if the correct value is certain, the row is
flagged if it is still valid for revenue, or the row is quarantined with a reason. No row is silently dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnull,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from tillmark.functions.parsing import (
    RATE_TYPE,
    read_date,
    read_decimal,
    read_integer,
    read_money,
)
from tillmark.functions.text import postal_code, proper_name
from tillmark.operators.blocks import (
    is_large_row_count,
    use_small_splits,
    store_blocks,
    estimate_task_count,
)
from tillmark.operators.ordering import (
    number_rows_in_blocks,
    number_range_partitioned_rows,
    assign_range_blocks,
)
from tillmark.policy import DEFAULT_WINDOW, ReportingWindow
from tillmark.sources.staging import ORDER_COLUMNS
from tillmark.star.calendar import in_window

LINE_KEY = "order_line_key"
NUMBERS = ("sales", "quantity", "discount", "profit")

# Rejection rules for order rows, evaluated in order. The first match is recorded as the reason.
REJECT_RULES = {
    "missing_order_id": "order_id IS NULL OR trim(order_id) = ''",
    "missing_customer_id": "customer_id IS NULL OR trim(customer_id) = ''",
    "missing_product_id": "product_id IS NULL OR trim(product_id) = ''",
    "missing_order_date": "order_date IS NULL OR trim(order_date) = ''",
    "unparseable_order_date": "typed_order_date IS NULL",
    "unparseable_number": " OR ".join(
        f"(typed_{name} IS NULL AND trim({name}) <> '')" for name in NUMBERS
    ),
    "zero_sales_with_quantity": "typed_sales = 0 AND typed_quantity >= 1",
    "negative_sales": "typed_sales < 0",
    "non_positive_quantity": "typed_quantity < 1",
    "discount_out_of_range": "typed_discount < 0 OR typed_discount > 1",
    "order_date_out_of_window": "NOT is_in_window",
}

# Line value before discount. Full-price lines are the most common case and skip the division.
_GROSS_LIST_VALUE_SQL = """
    CAST(CASE WHEN typed_discount = 0 THEN typed_sales
              WHEN typed_discount < 1 THEN CAST(typed_sales / (1 - typed_discount) AS decimal(18,4))
         END AS decimal(18,4))"""


def classify_orders(
    staged_df: DataFrame, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Add parsed `typed_` columns and a `reject_reason` (null for valid rows) to raw order rows.

    The parsed values go through a single-row generator. As plain columns, Spark would inline them into any filter on
    the reason and re-parse each string for every rule that references it.
    """
    typed_struct = struct(
        read_date("order_date").alias("typed_order_date"),
        read_money("sales").alias("typed_sales"),
        read_integer("quantity").alias("typed_quantity"),
        read_decimal("discount", RATE_TYPE).alias("typed_discount"),
        read_money("profit").alias("typed_profit"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_RULES.items()
    )
    typed_df = staged_df.select("*", inline(array(typed_struct)))
    typed_df = typed_df.withColumn(
        "is_in_window", in_window("typed_order_date", window)
    )
    return typed_df.selectExpr(
        "* EXCEPT (is_in_window)", f"CASE {when_clauses} END AS reject_reason"
    )


def classify_and_number_orders(
    staged_df: DataFrame, window: ReportingWindow = DEFAULT_WINDOW, after: int = 0
) -> DataFrame:
    """Classify and materialize rows read from files, assigning an `order_line_key` to the valid ones.

    Keys are ordered by date, order and product. File position breaks ties, so even heavily duplicated rows are spread
    across many tasks. Rows are partitioned before classification because Spark rescans them to sample range bounds.
    Large loads are written to Parquet by range, since shuffling and checkpointing them would exhaust disk space.
    """
    spark = staged_df.sparkSession
    row_count = staged_df.count()
    is_valid = isnull("reject_reason")
    sort_keys = ["_day", "order_id", trim("product_id"), "_place"]
    sortable_df = staged_df.select(
        *ORDER_COLUMNS,
        read_date("order_date").alias("_day"),
        monotonically_increasing_id().alias("_place"),
    )
    if not is_large_row_count(row_count):
        return number_range_partitioned_rows(
            classify_orders(sortable_df.repartitionByRange(*sort_keys), window),
            sort_keys,
            LINE_KEY,
            after,
            is_valid,
        )
    block_count = estimate_task_count(spark, row_count)
    with use_small_splits(spark):
        classified_df = classify_orders(
            assign_range_blocks(sortable_df, sort_keys, row_count, block_count), window
        )
        # After parsing, the raw numeric strings are only needed for quarantined rows.
        blocks = store_blocks(
            classified_df.withColumns(
                {name: when(~is_valid, col(name)) for name in NUMBERS}
            ),
            block_count,
        )
    return number_rows_in_blocks(blocks, sort_keys, LINE_KEY, after, is_valid)


def rejected_rows(classified_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the raw rejected rows with their reason and rejection timestamp, preceded by any `passthrough_cols`."""
    rejected_df = classified_df.filter("reject_reason IS NOT NULL")
    return rejected_df.selectExpr(
        *passthrough_cols,
        *ORDER_COLUMNS,
        "reject_reason",
        "current_timestamp() AS rejected_at",
    )


def clean_lines(classified_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid rows, typed and cleaned, preceded by any `passthrough_cols`.

    A ship date earlier than the order date is set to null and flagged, since the sale itself is still valid.
    """

    def trim_exprs(*names: str) -> list[str]:
        return [f"trim({name}) AS {name}" for name in names]

    cleaned_df = classified_df.filter("reject_reason IS NULL").withColumns(
        {
            "shipped": read_date("ship_date"),
            "postal_code": postal_code("postal_code"),
            "region": proper_name("region"),
            "gross_list_value": expr(_GROSS_LIST_VALUE_SQL),
        }
    )
    return cleaned_df.selectExpr(
        *passthrough_cols,
        "row_id AS src_row_id",
        "order_id",
        "typed_order_date AS order_date",
        "CASE WHEN shipped >= typed_order_date THEN shipped END AS ship_date",
        "shipped < typed_order_date AS ship_date_invalid",
        *trim_exprs("ship_mode", "customer_id", "customer_name", "segment"),
        "trim(country_region) AS country",
        *trim_exprs("city", "state"),
        "postal_code",
        "region",
        *trim_exprs("product_id", "category", "sub_category", "product_name"),
        *(f"typed_{name} AS {name}" for name in NUMBERS),
        "gross_list_value",
        "CAST(gross_list_value - typed_sales AS decimal(18,4)) AS discount_value",
        "typed_profit < 0 AS is_loss_making",
    )


def clean_return_notices(staged_df: DataFrame) -> DataFrame:
    """Trim return notices and drop those without an order ID. Any status means the entire order was returned."""
    trimmed_df = staged_df.selectExpr(
        "trim(order_id) AS order_id", "trim(return_status) AS return_status"
    )
    return trimmed_df.filter("order_id <> ''")


def returned_orders(staged_df: DataFrame) -> DataFrame:
    """Deduplicate return notices to one row per order, so joins to order lines don't fan out."""
    return (
        clean_return_notices(staged_df)
        .groupBy("order_id")
        .agg(F.min("return_status").alias("return_status"))
    )
