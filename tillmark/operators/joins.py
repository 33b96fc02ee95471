"""Null-safe many-to-one joins that handle data skew from hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillmark.operators.blocks import (
    BLOCK_COLUMN,
    BUCKET_COLUMN,
    BucketedBlocks,
    is_large_row_count,
    sized_tasks,
    estimate_task_count,
)
from tillmark.operators.lineage import pin
from tillmark.session import get_conf_bytes

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

# A key is hot if it exceeds both the per-salt row limit and 1/10,000 of all rows. This guarantees fewer than
# 10,000 hot keys, so the list is safe to broadcast. Other keys are joined without salting.
_ROWS_PER_SALT = 2_000
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 50_000


@dataclass(frozen=True)
class LookupTable:
    """A stored or checkpointed table with one row per join key, and its size in bytes if already known."""

    table: DataFrame
    keys: Sequence[str]
    size: int | None = None


def measure_table_bytes(table: DataFrame) -> int:
    """Return the table's uncompressed size in bytes, which can be many times its size on disk."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(table.columns)
    variable_bytes_exprs = [
        _variable_length_bytes_sql(f"`{field.name}`", field.dataType)
        for field in table.schema
    ]
    return (
        table.selectExpr(
            f"sum({' + '.join([f'{fixed_bytes}L', *variable_bytes_exprs])})"
        ).first()[0]
        or 0
    )


def _variable_length_bytes_sql(column_sql: str, kind: DataType) -> str:
    """Return a SQL expression for a value's size in bytes, excluding its fixed-width field."""
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(octet_length({column_sql}), 0)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"coalesce(array_size({column_sql}), 0) * {_FIELD_BYTES}L"
    if isinstance(kind, ArrayType | MapType | StructType):
        return f"coalesce(octet_length(to_json({column_sql})), 0)"
    return "0"


def pinned_lookup(table: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Checkpoint a derived table and measure its size so that it can be reused across joins."""
    checkpointed_df = pin(table)
    return LookupTable(checkpointed_df, keys, measure_table_bytes(checkpointed_df))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(wanted: LookupTable) -> bool:
    size_bytes = (
        measure_table_bytes(wanted.table) if wanted.size is None else wanted.size
    )
    return size_bytes <= get_broadcast_threshold(wanted.table.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping one copy of the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def with_scalar_aggregates(rows: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Add the columns of single-row aggregates to every row, using one scalar subquery per aggregate."""
    subqueries = {
        f"_scalars_{index}": agg_df.select(struct("*")).scalar()
        for index, agg_df in enumerate(aggregates)
    }
    return rows.withColumns(subqueries).select(
        *rows.columns, *(f"{name}.*" for name in subqueries)
    )


class HotKeys:
    """Lazily computes and caches a table's hot key values for each set of join keys.

    Set `from_files` if the rows are read directly from files. Their row count is then cheap to compute, and is used
    to size the tasks that count the keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        rows_per_salt: int = _ROWS_PER_SALT,
        from_files: bool = False,
    ):
        self._rows = rows
        self._rows_per_salt = rows_per_salt
        self._from_files = from_files
        self._counted: dict[tuple[str, ...], DataFrame] = {}
        self._lock = Lock()

    def of(self, *keys: str) -> DataFrame:
        with self._lock:
            if keys not in self._counted:
                with sized_tasks(
                    self._rows.sparkSession, self.row_count if self._from_files else 0
                ):
                    self._counted[keys] = _hot_keys(
                        self._rows, keys, self._rows_per_salt
                    )
            return self._counted[keys]

    @cached_property
    def row_count(self) -> int:
        return self._rows.count()


def aggregate_per_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    hot: HotKeys,
    expansion_factor: int = 1,
) -> DataFrame:
    """Apply an `aggregate` whose grouping includes `key` and yields up to `expansion_factor` groups per input row.

    When there are nearly as many groups as rows, map-side aggregation saves little and holds an entire input split
    in memory. Large inputs are therefore repartitioned by key into bounded-size tasks first. Only hot keys, whose
    rows do reduce well, are aggregated map-side.
    """
    if not is_large_row_count(hot.row_count):
        return aggregate(rows)
    num_partitions = estimate_task_count(
        rows.sparkSession, hot.row_count * expansion_factor
    )
    if hot.of(key).isEmpty():
        return aggregate(rows.repartition(num_partitions, key))
    hot_df, non_hot_df = (
        null_safe_join(rows, broadcast(hot.of(key)), [key], how)
        for how in ("semi", "anti")
    )
    return aggregate(non_hot_df.repartition(num_partitions, key)).unionByName(
        aggregate(hot_df)
    )


def sum_and_count_distinct(
    rows: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    key: str,
    hot: HotKeys,
    expansion_factor: int = 1,
) -> DataFrame:
    """Sum `sum_cols` and count distinct non-null keys (as `distinct`) for a small number of groups.

    `rows` may have up to `expansion_factor` times `hot.row_count` rows. Large inputs are repartitioned by key into
    bounded-size tasks. Hot keys are salted across several tasks, so only they need deduplicating in the final step.
    """
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    if not is_large_row_count(hot.row_count):
        return rows.groupBy(*by).agg(*sum_aggs, count_distinct(key).alias("distinct"))
    salt = expr("pmod(spark_partition_id(), _salts) AS _share")
    salted_df = null_safe_join(rows, broadcast(hot.of(key)), [key]).select(
        *by, *sum_cols, key, salt
    )
    partitioned_df = salted_df.repartition(
        estimate_task_count(rows.sparkSession, hot.row_count * expansion_factor),
        key,
        "_share",
    )
    non_hot_key, hot_key = (
        when(condition, col(key))
        for condition in (isnull("_share"), isnotnull("_share"))
    )
    per_key_df = partitioned_df.groupBy(*by, key, "_share").agg(*sum_aggs)
    return per_key_df.groupBy(*by).agg(
        *sum_aggs, (count(non_hot_key) + count_distinct(hot_key)).alias("distinct")
    )


def lookup(
    rows: DataFrame,
    *lookups: LookupTable,
    keys_like: DataFrame | HotKeys | None = None,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Left-join each lookup table to `rows`, leaving its columns null for unmatched keys.

    A table is broadcast if its measured size is within the session's threshold. Larger tables use a shuffle join
    with hot keys salted across tasks. Hot keys are detected from `rows`, or from `keys_like` if given. Pass it when
    another source has a similar key distribution and is cheaper to read or has already been counted.
    """
    key_source = rows if keys_like is None else keys_like
    hot_keys = (
        key_source
        if isinstance(key_source, HotKeys)
        else HotKeys(key_source, rows_per_salt)
    )
    joined_df = rows
    for lookup_table in lookups:
        if fits_broadcast(lookup_table):
            joined_df = null_safe_join(
                joined_df, broadcast(lookup_table.table), lookup_table.keys
            )
        else:
            joined_df = _salted_join(
                joined_df,
                lookup_table,
                hot_keys.of(*lookup_table.keys),
                hot_keys.row_count if hot_keys is keys_like else 0,
            )
    return joined_df


def lookup_in_blocks(blocks: BucketedBlocks, *lookups: LookupTable) -> DataFrame:
    """Like `lookup`, but avoids shuffling the bucketed rows if the result is written under `joining_in_blocks`.

    Only each block's distinct keys are joined to a large table, and the matches are joined back. This also avoids
    skew from hot keys.
    """
    joined_df = blocks.rows
    for lookup_table in lookups:
        if fits_broadcast(lookup_table):
            joined_df = null_safe_join(
                joined_df, broadcast(lookup_table.table), lookup_table.keys
            )
            continue
        distinct_keys_df = blocks.rows.select(
            BUCKET_COLUMN, *lookup_table.keys
        ).distinct()
        matched_df = null_safe_join(
            distinct_keys_df,
            lookup_table.table.hint("merge"),
            lookup_table.keys,
            "inner",
        ).repartition(blocks.count, BUCKET_COLUMN)
        right_aliases = {key: f"_right_{key}" for key in distinct_keys_df.columns}
        join_conditions = [
            f"`{key}` {'=' if key == BUCKET_COLUMN else '<=>'} `{alias}`"
            for key, alias in right_aliases.items()
        ]
        right_df = matched_df.withColumnsRenamed(right_aliases).hint("shuffle_hash")
        joined_df = joined_df.join(
            right_df, expr(" AND ".join(join_conditions)), "left"
        ).drop(*right_aliases.values())
    return joined_df.drop(BLOCK_COLUMN, BUCKET_COLUMN)


def _hot_keys(rows: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys_df = with_scalar_aggregates(
        key_counts_df, key_counts_df.selectExpr("sum(_rows) AS _all_rows")
    ).filter(f"_rows > {rows_per_salt} AND _rows > _all_rows / {_MAX_HOT_KEYS}")
    return pin(
        hot_keys_df.selectExpr(
            *keys, f"int(least(ceil(_rows / {rows_per_salt}), {_MAX_SALTS})) AS _salts"
        )
    )


def _salted_join(
    rows: DataFrame, wanted: LookupTable, hot_keys_df: DataFrame, size: int
) -> DataFrame:
    """Left-join a lookup table, salting hot keys by input partition ID.

    This salt also spreads identical rows, and is deterministic across task retries. `size` is the row count if it
    is cheap to compute, and 0 otherwise.
    """
    join_keys = [*wanted.keys, "_salt"]

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            null_safe_join(df, broadcast(hot_keys_df), wanted.keys)
            .withColumn("_salt", expr(salt_sql))
            .drop("_salts")
        )

    salted_df = add_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    replicated_df = add_salt(
        wanted.table, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    if not is_large_row_count(size):
        return null_safe_join(salted_df, replicated_df.hint("merge"), join_keys).drop(
            "_salt"
        )
    # Struct equality is also null-safe and, unlike `<=>`, lets both sides be pre-partitioned by the join key.
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    num_partitions = estimate_task_count(rows.sparkSession, size)
    left_key = struct(*join_keys)
    right_key = struct(*(col(alias).alias(key) for key, alias in right_aliases.items()))
    right_df = (
        replicated_df.withColumnsRenamed(right_aliases)
        .repartition(num_partitions, right_key)
        .hint("merge")
    )
    return (
        salted_df.repartition(num_partitions, left_key)
        .join(right_df, left_key == right_key, "left")
        .drop("_salt", *right_aliases.values())
    )
