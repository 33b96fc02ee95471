"""Generic profilers for DataFrames of string columns.

Most start from value counts, so each check runs once per distinct value and a high-frequency value reduces to one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tillmark.functions.arithmetic import null_to_zero, sum_if
from tillmark.functions.text import (
    normalize_text,
    is_non_ascii,
    is_padded,
    to_sql_literal,
)
from tillmark.operators.blocks import estimate_task_count
from tillmark.operators.frames import (
    create_local_dataframe,
    aggregate_and_unpivot,
    union_all,
)
from tillmark.policy import SKETCH_LOG2_BUCKETS

_SKETCHES_PER_MERGE = 1000


def count_rows_where(condition: Column | str) -> Column:
    """Return an aggregate over value counts that gives the number of source rows matching a condition."""
    return null_to_zero(sum_if(condition, "occurrences"))


def key_counts(df: DataFrame, *key_columns: str) -> DataFrame:
    """Count the `occurrences` of each key value, including nulls."""
    return df.groupBy(*key_columns).agg(count("*").alias("occurrences"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each `value` per `column_name` in a single scan."""
    return key_counts(
        df.unpivot([], list(columns), "column_name", "value"), "column_name", "value"
    )


def repeated_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    return key_counts(df, *key_columns).filter("occurrences > 1")


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count the `occurrences` of each non-null key that is missing from the parent table."""
    return key_counts(df.dropna(subset=key), key).join(
        parent_df.select(key).distinct(), key, "anti"
    )


def check_grain(df: DataFrame, *key_columns: str) -> DataFrame:
    """Check a key for uniqueness. Null counts as missing in a single-column key and as a value in a composite key."""
    is_valid_key = f"{key_columns[0]} IS NOT NULL" if len(key_columns) == 1 else "true"
    return key_counts(df, *key_columns).selectExpr(
        "coalesce(sum(occurrences), 0) AS total_rows",
        f"count_if({is_valid_key}) AS distinct_keys",
        f"coalesce(sum(occurrences), 0) - count_if({is_valid_key}) AS excess_rows",
        f"count_if({is_valid_key} AND occurrences > 1) AS repeated_keys",
    )


def _group_value_counts_by_column(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group value counts by column, adding a zero-count row per column so that empty input still reports every column."""
    counts_df = value_counts(df, columns)
    zero_counts_df = create_local_dataframe(
        df.sparkSession, [(name, None, 0) for name in columns], counts_df.schema
    )
    return counts_df.union(zero_counts_df).groupBy("column_name")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and exact distinct counts and min/max values for each column."""
    return _group_value_counts_by_column(df, columns).agg(
        F.sum("occurrences").alias("total_rows"),
        count_rows_where("value IS NULL").alias("null_count"),
        count_rows_where("trim(value) = ''").alias("blank_count"),
        count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def profile_columns_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and approximate distinct counts, shuffling only one HyperLogLog sketch per column and task.

    The sketches are merged in two stages, so that no single task has to read a sketch from every other task.
    """

    def build_partial_agg(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings and they should count as a distinct value.
        sketch = f"hll_sketch_agg(CASE WHEN {name} IS NOT NULL THEN xxhash64({name}) END, {SKETCH_LOG2_BUCKETS})"
        return expr(
            f"struct(count({name}) AS filled, count_if(trim({name}) = '') AS blank, {sketch} AS sketch)"
        )

    def build_final_aggs(name: str) -> dict[str, str]:
        return {
            "total_rows": "sum(_rows)",
            "null_count": f"sum(_rows - {name}.filled)",
            "blank_count": f"sum({name}.blank)",
            "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({name}.sketch))",
        }

    merge_groups = df.withColumn(
        "_merge", expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    ).groupBy("_merge")
    partial_df = merge_groups.agg(
        count("*").alias("_rows"),
        *(build_partial_agg(name).alias(name) for name in columns),
    )
    return aggregate_and_unpivot(
        partial_df, "column_name", {name: build_final_aggs(name) for name in columns}
    ).fillna(0)


def count_text_issues(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the extra distinct values caused by case and padding, and the rows with padding or non-ASCII characters."""
    return _group_value_counts_by_column(df, columns).agg(
        count("value").alias("raw_distinct_values"),
        count_distinct(normalize_text("value")).alias("normalized_distinct_values"),
        (count("value") - count_distinct(normalize_text("value"))).alias(
            "phantom_distinct_values"
        ),
        count_rows_where(is_padded("value")).alias("padded_rows"),
        count_rows_where(is_non_ascii("value")).alias("non_ascii_rows"),
    )


def find_text_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the raw variants of each value that appears with inconsistent case or padding."""
    raw_values = array_join(sort_array(collect_list(to_sql_literal("value"))), ", ")
    return (
        value_counts(df, columns)
        .groupBy("column_name", normalize_text("value").alias("normalized_value"))
        .agg(count("value").alias("raw_variations"), raw_values.alias("raw_values"))
        .filter("raw_variations > 1")
    )


def classify_duplicates(
    df: DataFrame, key_columns: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Classify each duplicated non-null key as exact duplicates or as multiple versions that differ in some column.

    Rows are compared by SHA-256 digest to avoid shuffling their text. JSON encoding distinguishes null from empty strings.
    """
    digest = unhex(sha2(to_json(array(*df.columns)), 256))
    hashed_df = df.dropna(subset=list(key_columns)).withColumn("digest", digest)
    key_stats_df = (
        key_counts(hashed_df, *key_columns, *amount_columns, "digest")
        .groupBy(*key_columns)
        .agg(
            F.sum("occurrences").alias("total_rows"),
            count("*").alias("distinct_row_versions"),
            expr(
                "if(count(*) = 1, 'EXACT_DUPLICATE', 'MULTIPLE_VERSIONS') AS duplicate_type"
            ),
            count_distinct(struct(*amount_columns)).alias("distinct_amounts"),
        )
    )
    return key_stats_df.filter("total_rows > 1")


def find_key_conflicts(
    df: DataFrame, attributes_by_key: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find the keys that violate a functional dependency, and list the conflicting attribute values.

    Each key's attributes are deduplicated together, then repartitioned by key to bound the partition size. Only keys
    that still have multiple variants are unpivoted by attribute and have their values collected.
    """
    num_partitions = estimate_task_count(df.sparkSession, df.count())

    def find_conflicts_for_key(key: str, attributes: Sequence[str]) -> DataFrame:
        variants_df = (
            df.selectExpr(f"{key} AS key_value", *attributes)
            .dropna(subset="key_value")
            .distinct()
        )
        variant_count = count("*").over(Window.partitionBy("key_value"))
        multi_variant_df = (
            variants_df.repartition(num_partitions, "key_value")
            .withColumn("_variants", variant_count)
            .filter("_variants > 1")
        )
        stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
        unpivoted_df = multi_variant_df.selectExpr(
            "key_value", f"stack({len(attributes)}, {stack_args}) AS (attribute, value)"
        )
        value_sets_df = unpivoted_df.groupBy("attribute", "key_value").agg(
            sort_array(collect_set("value")).alias("found")
        )
        return value_sets_df.filter("size(found) > 1").selectExpr(
            f"'{key}' AS key_column",
            "attribute",
            "key_value",
            "bigint(size(found)) AS distinct_values",
            "array_join(found, ' | ') AS attribute_values",
        )

    return union_all(
        find_conflicts_for_key(key, attributes)
        for key, attributes in attributes_by_key.items()
        if attributes
    )
