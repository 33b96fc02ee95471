"""Row numbers, running totals, ntiles and medians over a global order, without a single-partition sort.

Rows are range-partitioned, sorted within partitions, and checkpointed to keep the partitioning stable. A row's
global position is its position within its partition plus the row counts of all preceding partitions. These offsets
have at most one row per partition, so they are safe to broadcast.

The sort order should end in a unique tiebreaker column: rows that tie on every column land in the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tillmark.functions.arithmetic import ColumnOrName, to_column, null_to_zero
from tillmark.operators.blocks import BLOCK_COLUMN, BUCKET_COLUMN, BucketedBlocks
from tillmark.operators.joins import null_safe_join, lookup, pinned_lookup
from tillmark.operators.lineage import pin

_SAMPLES_PER_RANGE = 100
# A task skips the shuffle for a range if it holds about 5% or more of that range, which bounds the files per range.
_MIN_SAMPLES_TO_STAY_LOCAL = 5


def _sort_within_ranges(
    partitioned_df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort within partitions and checkpoint, adding the partition ID `_slice` and a `_row` ID consecutive within it."""
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return pin(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    after: int = 0,
) -> DataFrame:
    """Number the rows consecutively in the given order, starting at `after` + 1."""
    return number_range_partitioned_rows(
        df.repartitionByRange(*order_by), order_by, output_col, after
    )


def number_range_partitioned_rows(
    partitioned_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    after: int = 0,
    condition: Column | None = None,
) -> DataFrame:
    """Number rows that are already range-partitioned by `order_by`. Rows where `condition` is false get null."""
    should_number = lit(True) if condition is None else condition
    sorted_df = _sort_within_ranges(partitioned_df, [should_number.desc(), *order_by])
    sizes_df = sorted_df.groupBy("_slice").agg(
        count_if(should_number).alias("size"), F.min("_row").alias("first_row")
    )
    first_number_sql = f"{after + 1} + sum(size) OVER (ORDER BY _slice) - size"
    offsets_df = sizes_df.coalesce(1).selectExpr(
        "_slice", f"{first_number_sql} - first_row AS _shift"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_slice", "left")
    return joined_df.select(
        when(should_number, expr("_row + _shift")).alias(output_col),
        *partitioned_df.columns,
    )


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[ColumnOrName], row_count: int, num_blocks: int
) -> DataFrame:
    """Split the rows into `num_blocks` ranges by `order_by`, and add each row's range index as `BLOCK_COLUMN`.

    `df` should be read from files and have about `row_count` rows. Rows stay in their task if it holds enough of
    their range, and only the rest are shuffled. Sampling determines the range boundaries and which rows are
    shuffled, but does not affect the order of the ranges.
    """
    keyed_df = df.withColumns(
        {"_task": spark_partition_id(), "_key": struct(*order_by)}
    )
    sample_df = pin(
        keyed_df.select("_task", "_key").sample(
            min(1.0, _SAMPLES_PER_RANGE * num_blocks / row_count), seed=0
        )
    )
    min_keys_df = (
        sample_df.repartitionByRange(num_blocks, "_key")
        .groupBy(spark_partition_id())
        .agg(F.min("_key").alias("_key"))
    )
    boundaries_json = min_keys_df.agg(
        to_json(F.slice(sort_array(collect_list("_key")), 2, num_blocks - 1))
    ).first()[0]
    boundaries = from_json(
        lit(boundaries_json), f"array<{dict(sample_df.dtypes)['_key']}>"
    )
    binary_search_steps = lit(
        [2**power for power in reversed(range(num_blocks.bit_length()))]
    )
    block_id = aggregate(
        binary_search_steps,
        lit(0),
        lambda index, step: when(
            get(boundaries, index + step - 1) <= col("_key"), index + step
        ).otherwise(index),
    )
    sample_counts_df = sample_df.groupBy("_task", block_id.alias(BLOCK_COLUMN)).count()
    local_blocks_df = broadcast(
        pin(sample_counts_df.filter(col("count") >= _MIN_SAMPLES_TO_STAY_LOCAL))
    )
    assigned_df = keyed_df.withColumn(BLOCK_COLUMN, block_id).drop("_key")
    local_df, to_shuffle_df = (
        assigned_df.join(local_blocks_df, ["_task", BLOCK_COLUMN], how).drop("_task")
        for how in ("semi", "anti")
    )
    return local_df.union(to_shuffle_df.repartitionById(num_blocks, BLOCK_COLUMN))


def number_rows_in_blocks(
    blocks: BucketedBlocks,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    after: int,
    condition: Column,
) -> DataFrame:
    """Like `number_range_partitioned_rows`, but for rows stored in blocks from `assign_range_blocks`."""
    df = blocks.rows
    sizes_df = df.groupBy(BLOCK_COLUMN).agg(count_if(condition).alias("size"))
    offsets_df = sizes_df.coalesce(1).selectExpr(
        BLOCK_COLUMN,
        f"{after} + sum(size) OVER (ORDER BY {BLOCK_COLUMN}) - size AS _shift",
    )
    block_window = Window.partitionBy(BUCKET_COLUMN, BLOCK_COLUMN).orderBy(
        condition.desc(), *order_by
    )
    numbered_df = df.withColumn("_row", row_number().over(block_window))
    joined_df = numbered_df.join(broadcast(offsets_df), BLOCK_COLUMN, "left")
    return joined_df.select(
        when(condition, expr("_row + _shift")).alias(output_col),
        *df.drop(BLOCK_COLUMN, BUCKET_COLUMN).columns,
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a row number (`position`) and the cumulative sum of `amount_col` (`running`) for each `within` group."""
    sorted_df = _sort_within_ranges(
        df.repartitionByRange(*within, *order_by), [*within, *order_by]
    )
    partition_cols = ["_slice", *within]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sorted_df.groupBy(*partition_cols)
        .agg(count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            *partition_cols,
            *(
                F.sum(name).over(preceding_window).alias(name)
                for name in ("_rows", "_amount")
            ),
        )
        .filter("_rows > 0")
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals_df = sorted_df.withColumns(
        {
            "position": count("*").over(running_window),
            "running": F.sum(amount_col).over(running_window),
        }
    )
    return null_safe_join(
        local_totals_df, broadcast(offsets_df), partition_cols
    ).select(
        *df.columns,
        (col("position") + null_to_zero("_rows")).alias("position"),
        expr("coalesce(running + _amount, running, _amount) AS running"),
    )


def with_dense_rank(
    df: DataFrame, amount_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a dense rank (`position`) by `amount_col` descending, and a cumulative sum (`running`) that includes ties.

    Both are null where the amount is null. `df` is read more than once, so it should be stored or checkpointed.
    """
    rank_keys = [*within, amount_col]
    distinct_amounts_df = (
        df.filter(isnotnull(amount_col))
        .groupBy(*rank_keys)
        .agg(F.sum(amount_col).alias("_tied_amount"))
    )
    ranks_df = with_running_total(
        distinct_amounts_df, [desc(amount_col)], "_tied_amount", within
    ).drop("_tied_amount")
    return lookup(df, pinned_lookup(ranks_df, rank_keys))


def tile(position: ColumnOrName, row_count: int, num_tiles: int) -> Column:
    """Compute SQL's `ntile` from a position in 1..`row_count`. Any remainder adds one row to each of the first tiles."""
    tile_size, remainder = divmod(row_count, num_tiles)
    offsets = [index * tile_size + min(index, remainder) for index in range(num_tiles)]
    return sum((to_column(position) > offset).cast("int") for offset in offsets)


def exact_median(
    df: DataFrame, value_col: str, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Compute the exact `median` of each group's non-null values, averaging the middle two for even counts.

    `id_col` must be unique within a group. No group has to fit in a single task, however large it is.
    """
    ranked_df = with_row_numbers(
        df.select(*group_cols, value_col, id_col).filter(isnotnull(value_col)),
        [*group_cols, value_col, id_col],
    )
    endpoint_sums_df = ranked_df.groupBy(*group_cols).agg(
        expr("min(position) + max(position) AS ends")
    )
    midpoints_df = endpoint_sums_df.selectExpr(
        "explode(array(ends div 2, (ends + 1) div 2)) AS position"
    )
    return (
        ranked_df.join(midpoints_df, "position")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
