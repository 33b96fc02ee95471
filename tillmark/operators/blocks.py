"""Store large DataFrames as bucketed tables with task-sized buckets, so that work within a block needs no shuffle.

Shuffles and checkpoints store whole rows, which for wide text rows takes many times more space than Parquet.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod, split

from tillmark.operators.lineage import (
    COMPRESSION_CODEC,
    new_scratch_path,
    eager_shuffle_cleanup,
)
from tillmark.session import setting, get_conf_bytes
from tillmark.sources.folder import Folder

# A row's block id, and the bucketing key that hashes that block to its own bucket.
BLOCK_COLUMN = "_block"
BUCKET_COLUMN = "_bucket"

ROWS_PER_TASK = 250_000

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SPLIT_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class BucketedBlocks:
    """Stored rows that Spark knows to be partitioned by `BUCKET_COLUMN` into `count` partitions."""

    rows: DataFrame
    count: int


def is_large_row_count(rows: int) -> bool:
    """Return whether the row count is large enough to justify the extra jobs that size-aware planning needs."""
    return rows > 2 * ROWS_PER_TASK


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count at which each task's rows fit in memory.

    Spark sizes tasks by compressed bytes, which are a poor predictor of memory use.
    """
    return max(ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size so a task can sort its split in memory. Partitioned and bucketed writes must sort."""
    return setting(
        spark,
        _MAX_PARTITION_BYTES_CONF,
        str(min(get_conf_bytes(spark, _MAX_PARTITION_BYTES_CONF), _SPLIT_BYTES)),
    )


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files so that `use_small_splits` applies whenever they are scanned, even in a caller's later action.

    A shuffle to hundreds of tasks buffers a whole split in memory. Split size comes from the session that opened the
    files, so they are opened in a dedicated session, and the union binds the result to the caller's session.
    """
    reader_session = spark.newSession()
    with use_small_splits(spark):
        for name, value in (
            spark.conf.getAll.items() - reader_session.conf.getAll.items()
        ):
            reader_session.conf.set(name, value)
    return read(spark).limit(0).union(read(reader_session))


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Bound the task size on both sides of the shuffle for actions that read and group this many rows from files."""
    if not is_large_row_count(rows):
        yield
        return
    num_partitions = str(
        max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
            estimate_task_count(spark, rows),
        )
    )
    advisory_bytes = str(
        min(get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF), _SPLIT_BYTES)
    )
    with use_small_splits(spark), setting(
        spark, _SHUFFLE_PARTITIONS_CONF, num_partitions
    ), setting(spark, _ADVISORY_PARTITION_SIZE_CONF, advisory_bytes):
        yield


@contextmanager
def joining_in_blocks(spark: SparkSession) -> Iterator[None]:
    """Let joins on `BUCKET_COLUMN` plus other keys reuse the existing bucketing.

    Outside this context, such joins return the same rows but need a shuffle.
    """
    with use_small_splits(spark), setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        yield


def read_order_block_id() -> Column:
    """Return a `BLOCK_COLUMN` expression that keeps consecutive rows in the same block."""
    row_index_in_partition = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return expr(
        f"spark_partition_id() + ({row_index_in_partition}) div {ROWS_PER_TASK}"
    )


def store_blocks(rows: DataFrame, count: int) -> BucketedBlocks:
    """Store rows bucketed by `BLOCK_COLUMN` modulo `count`, in a scratch folder deleted when the application exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "blocks")
    write_blocks(rows, col(BLOCK_COLUMN), count, path)
    Folder(spark, path).remove_at_exit()
    return open_blocks(spark, path, rows.schema.toNullable().toDDL(), count)


def write_blocks(rows: DataFrame, block_id: Column, count: int, path: str) -> None:
    """Write rows to a new folder, bucketed by a `BUCKET_COLUMN` derived from `block_id` modulo `count`.

    Each task writes one file per block it contains, so input partitions should span few blocks.
    """
    spark = rows.sparkSession
    table_name = _generate_table_name()
    bucketed_df = rows.withColumn(
        BUCKET_COLUMN,
        get(_find_bucket_values(spark, count), pmod(block_id, lit(count)).cast("int")),
    )
    with use_small_splits(spark), eager_shuffle_cleanup(spark):
        bucketed_df.write.bucketBy(count, BUCKET_COLUMN).saveAsTable(
            table_name, "parquet", path=path, compression=COMPRESSION_CODEC
        )
    spark.sql(f"DROP TABLE {table_name}")


def open_blocks(
    spark: SparkSession, path: str, schema: str, count: int
) -> BucketedBlocks:
    """Open the output of `write_blocks` as an external table, dropping its catalog entry once it is resolved."""
    table_name = _generate_table_name()
    storage_clause = (
        f"USING parquet CLUSTERED BY ({BUCKET_COLUMN}) INTO {count} BUCKETS"
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}, {BUCKET_COLUMN} bigint) {storage_clause} LOCATION {{path}}",
        path=path,
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return BucketedBlocks(bucketed_df, count)


def _generate_table_name() -> str:
    return f"tillmark_blocks_{uuid4().hex}"


def _find_bucket_values(spark: SparkSession, count: int) -> Column:
    """Return an array with a value that hashes to each bucket. Raw block ids would collide and leave buckets empty."""
    candidates = (
        spark.range(64 * count).groupBy(pmod(F.hash("id"), lit(count))).agg(F.min("id"))
    )
    value_by_bucket = dict(candidates.collect())
    values_csv = ",".join(
        str(value_by_bucket.get(bucket, -1 - bucket)) for bucket in range(count)
    )
    return split(lit(values_csv), ",").cast("array<bigint>")
