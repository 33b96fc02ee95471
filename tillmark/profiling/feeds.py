"""Profiling jobs for the staged orders, returns and targets. Jobs profile raw values unless stated otherwise.

Jobs that take `output` publish their result there along with a summary of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnull, lit, when

from tillmark.functions.measures import sum_aggs
from tillmark.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    YEAR_PATTERN,
    detect_date_format,
    matches_pattern,
    read_date,
)
from tillmark.functions.text import normalize_text, is_blank, proper_name
from tillmark.operators.frames import aggregate_and_unpivot, union_all
from tillmark.operators.lineage import pin
from tillmark.policy import DEFAULT_WINDOW, ReportingWindow
from tillmark.profiling import profilers
from tillmark.sources.staging import (
    ORDER_COLUMNS,
    ORDERS,
    RETURNS,
    TARGETS,
    read_staged,
)
from tillmark.sources.warehouse import Findings, Warehouse, publish_table
from tillmark.star.calendar import in_window
from tillmark.star.cleaning import NUMBERS, REJECT_RULES, classify_orders
from tillmark.star.targets import read_mapped_sheet, audit_sheet

_FEEDS = {"orders": ORDERS, "returns": RETURNS, "targets": TARGETS}

_CANDIDATE_KEYS = {
    "orders": [("row_id",), ("order_id", "product_id")],
    "returns": [("order_id",)],
    "targets": [("region",), ("year",), ("region", "year")],
}

# Attributes that each business key must uniquely determine before a dimension or an order-grain fact is built on it.
_FUNCTIONAL_DEPENDENCIES = {
    "customer_id": ("customer_name", "segment"),
    "product_id": ("product_name", "category", "sub_category"),
    "order_id": ("customer_id", "order_date"),
}

_NON_LABEL_COLUMNS = ("row_id", "order_date", "ship_date", "postal_code", *NUMBERS)

_FORMAT_PATTERNS = {
    "orders": {
        "sales": DECIMAL_PATTERN,
        "quantity": INTEGER_PATTERN,
        "discount": DECIMAL_PATTERN,
        "profit": DECIMAL_PATTERN,
        "postal_code": "[0-9]{5}",
    },
    "targets": {
        "year": YEAR_PATTERN,
        "revenue_target": DECIMAL_PATTERN,
        "units": INTEGER_PATTERN,
    },
}

# Range checks use regexes on well-formed numeric strings rather than casts, so long values cannot overflow.
_NEGATIVE_PATTERN = r"-[0.]*+[1-9].*"
_ABOVE_ONE_PATTERN = r"0*+(?:[2-9]|1[0-9]|1\.0*+[1-9]).*"
_OUT_OF_RANGE_PATTERNS = {
    "sales": _NEGATIVE_PATTERN,
    "quantity": "-.*|0++",
    "discount": f"{_NEGATIVE_PATTERN}|{_ABOVE_ONE_PATTERN}",
}

# Placeholder values commonly entered for a missing name.
_PLACEHOLDERS = ("n/a", "na", "null", "none", "unknown", "-")
_NAME_COLUMNS = {"orders": ("customer_name", "product_name"), "targets": ()}


def _prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def profile_feed_grain(spark: SparkSession, staging: str) -> DataFrame:
    """Count the rows in each feed and check its candidate keys for uniqueness."""
    feed_dfs = {
        feed: read_staged(spark, staging, table) for feed, table in _FEEDS.items()
    }
    return union_all(
        _prepend_literal_columns(
            profilers.check_grain(feed_dfs[feed], *key), feed=feed, grain=",".join(key)
        )
        for feed, keys in _CANDIDATE_KEYS.items()
        for key in keys
    )


def profile_columns(spark: SparkSession, staging: str) -> DataFrame:
    """Return null and blank counts, exact cardinality and min/max values for every order column."""
    return profilers.column_profile(read_staged(spark, staging, ORDERS), ORDER_COLUMNS)


def approx_column_profile(spark: SparkSession, staging: str) -> DataFrame:
    """Profile the order columns with approximate cardinalities, as a cheap first pass over a very large batch."""
    return profilers.profile_columns_approx(
        read_staged(spark, staging, ORDERS), ORDER_COLUMNS
    )


def profile_repeated_lines(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Distinguish exact duplicate rows from distinct lines that share an order and a product."""

    def summarize_by_type(df: DataFrame) -> DataFrame:
        return df.groupBy("duplicate_type").agg(
            count("*").alias("pairs"), *sum_aggs("total_rows")
        )

    orders_df = (
        read_staged(spark, staging, ORDERS).select(*ORDER_COLUMNS).drop("row_id")
    )
    duplicates_df = profilers.classify_duplicates(
        orders_df, ["order_id", "product_id"], NUMBERS
    )
    summary = Findings(
        "repeated_line_kinds",
        "Pairs and rows of each kind of repeat.",
        summarize_by_type,
    )
    return publish_table(
        duplicates_df,
        output,
        "repeated_lines",
        "One row per repeated order and product.",
        summary,
    )


def profile_text_hygiene(spark: SparkSession, staging: str) -> DataFrame:
    """Check the ID and label columns for inconsistent case, whitespace padding and non-ASCII characters."""
    label_columns = [name for name in ORDER_COLUMNS if name not in _NON_LABEL_COLUMNS]
    return profilers.count_text_issues(
        read_staged(spark, staging, ORDERS), label_columns
    )


def profile_text_variants(spark: SparkSession, staging: str) -> DataFrame:
    """List the raw spellings that normalize to the same category or region."""
    return union_all(
        profilers.find_text_variants(read_staged(spark, staging, _FEEDS[feed]), columns)
        .selectExpr(f"'{feed}.' || column_name AS source_column", "*")
        .drop("column_name")
        for feed, columns in {
            "orders": ["category", "region"],
            "targets": ["region"],
        }.items()
    )


def _matches_column_pattern(patterns: dict[str, str]) -> Column:
    """Return whether `value` matches the pattern for its `column_name`, or null if that column has no pattern."""
    matches = (
        when(col("column_name") == name, matches_pattern("value", pattern))
        for name, pattern in patterns.items()
    )
    return coalesce(*matches)


def _find_values_with_issues(spark: SparkSession, staging: str, feed: str) -> DataFrame:
    counts_df = profilers.value_counts(
        read_staged(spark, staging, _FEEDS[feed]),
        [*_FORMAT_PATTERNS[feed], *_NAME_COLUMNS[feed]],
    )
    issue = (
        when(~_matches_column_pattern(_FORMAT_PATTERNS[feed]), "bad_shape")
        .when(_matches_column_pattern(_OUT_OF_RANGE_PATTERNS), "out_of_range")
        .when(_matches_column_pattern({"profit": _NEGATIVE_PATTERN}), "loss")
        .when(
            col("column_name").isin(list(_NAME_COLUMNS[feed]))
            & normalize_text("value").isin(*_PLACEHOLDERS),
            "placeholder",
        )
    )
    classified_df = counts_df.select(
        "column_name", "value", issue.alias("issue"), "occurrences"
    )
    return _prepend_literal_columns(
        classified_df.filter("issue IS NOT NULL AND trim(value) <> ''"), feed=feed
    )


def profile_suspect_values(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """List malformed numbers and codes, out-of-range amounts and placeholder names, with their frequencies.

    The summary also counts the rows with a negative profit. Those are real losses, not defects.
    """
    issues_df = pin(
        union_all(
            _find_values_with_issues(spark, staging, feed) for feed in _FORMAT_PATTERNS
        )
    )
    summary_df = issues_df.groupBy("feed", "column_name", "issue").agg(
        F.sum("occurrences").alias("affected_rows")
    )
    is_defect = col("issue") != "loss"
    warehouse = Warehouse(spark, output)
    suspect_df = warehouse.write(
        "suspect_values",
        issues_df.filter(is_defect),
        "One row per suspect value of a column.",
    )
    warehouse.report(
        "suspect_rows",
        summary_df.withColumn("is_defect", is_defect),
        "Rows per column and issue.",
    )
    warehouse.publish()
    return suspect_df


def profile_dates(
    spark: SparkSession,
    staging: str,
    output: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Report the date formats used in the orders, the date range of each, and any unparseable values."""
    counts_df = profilers.value_counts(
        read_staged(spark, staging, ORDERS), ["order_date", "ship_date"]
    )
    date_format = (
        when(is_blank("value"), "blank")
        .when(isnull("day"), "unreadable")
        .otherwise(detect_date_format("value"))
    )
    counts_df = pin(
        counts_df.withColumn("day", read_date("value")).withColumn(
            "date_format", date_format
        )
    )
    formats_df = counts_df.groupBy("column_name", "date_format").agg(
        F.sum("occurrences").alias("row_count"),
        count("value").alias("distinct_values"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        profilers.count_rows_where(~in_window("day", window)).alias(
            "outside_window_rows"
        ),
    )
    unparseable_df = counts_df.filter("date_format = 'unreadable'").select(
        "column_name", "value", "occurrences"
    )
    warehouse = Warehouse(spark, output)
    formats_df = warehouse.write(
        "date_formats", formats_df, "One row per date column and format."
    )
    warehouse.report(
        "unreadable_dates", unparseable_df, "Dates that no known format can read."
    )
    warehouse.publish()
    return formats_df


def profile_ship_before_order(spark: SparkSession, staging: str) -> DataFrame:
    """List the rows whose ship date is earlier than their order date."""
    days_early = datediff(read_date("order_date"), read_date("ship_date")).alias(
        "days_early"
    )
    orders_df = read_staged(spark, staging, ORDERS).select(
        "row_id", "order_id", "order_date", "ship_date", days_early
    )
    return orders_df.filter("days_early > 0")


def profile_key_conflicts(spark: SparkSession, staging: str) -> DataFrame:
    """Find the customer, product and order IDs that have conflicting attribute values."""
    return profilers.find_key_conflicts(
        read_staged(spark, staging, ORDERS), _FUNCTIONAL_DEPENDENCIES
    )


def profile_returns_feed(spark: SparkSession, staging: str) -> DataFrame:
    """Report duplicate order IDs, order IDs missing from the orders feed, and status counts for the returns feed."""
    returns_df = read_staged(spark, staging, RETURNS)
    findings = {
        "repeated_order": profilers.repeated_keys(returns_df, "order_id"),
        "orphan_order": profilers.find_orphan_keys(
            returns_df, read_staged(spark, staging, ORDERS), "order_id"
        ),
        "status": profilers.key_counts(returns_df, "return_status"),
    }
    return union_all(
        _prepend_literal_columns(df.toDF("value", "occurrences"), finding=name)
        for name, df in findings.items()
    )


def defect_sweep(
    spark: SparkSession, staging: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the data quality checks on the orders and return the nonzero defect counts. A row may fail several checks."""
    orders_df = read_staged(spark, staging, ORDERS)
    row_checks = {
        "blank_postal_code": "postal_code IS NULL OR trim(postal_code) = ''",
        "ship_before_order": "typed_ship_date < typed_order_date",
        "negative_quantity": "typed_quantity < 0",
        "discount_out_of_range": REJECT_RULES["discount_out_of_range"],
        "zero_sales_with_quantity": REJECT_RULES["zero_sales_with_quantity"],
        "order_date_out_of_window": "NOT is_in_window",
        "sales_not_numeric": r"sales NOT RLIKE r'^-?[0-9]++\.?[0-9]*+\z'",
        "date_not_iso": r"order_date NOT RLIKE r'^[0-9]{4}-[0-9]{2}-[0-9]{2}\z'",
        "region_needs_fix": "region <> proper_region",
        "category_needs_trim": "category <> trim(category)",
        "ship_mode_needs_trim": "ship_mode <> trim(ship_mode)",
    }
    classified_df = classify_orders(orders_df).withColumns(
        {
            "typed_ship_date": read_date("ship_date"),
            "proper_region": proper_name("region"),
            "is_in_window": in_window("typed_order_date", window),
        }
    )
    row_check_aggs = {
        name: {"defect_count": f"count_if({condition})"}
        for name, condition in row_checks.items()
    }

    def find_name_conflicts(key: str, name_column: str) -> DataFrame:
        return profilers.repeated_keys(
            orders_df.select(key, name_column).dropna(subset=name_column).distinct(),
            key,
        )

    key_checks = {
        "duplicate_row_id": profilers.repeated_keys(orders_df, "row_id"),
        "product_id_many_names": find_name_conflicts("product_id", "product_name"),
        "customer_id_many_names": find_name_conflicts("customer_id", "customer_name"),
    }
    key_check_dfs = (
        _prepend_literal_columns(
            df.selectExpr("count(*) AS defect_count"), check_name=name
        )
        for name, df in key_checks.items()
    )
    return union_all(
        [
            aggregate_and_unpivot(classified_df, "check_name", row_check_aggs),
            *key_check_dfs,
        ]
    ).filter("defect_count > 0")


def targets_file_audit(spark: SparkSession, staging: str) -> DataFrame:
    """Audit the targets sheet's mapping, duplicates, unit labels and owners, per raw spelling and overall."""
    return audit_sheet(read_mapped_sheet(spark, staging))
