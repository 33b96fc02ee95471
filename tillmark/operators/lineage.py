"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmark.session import setting
from tillmark.sources.folder import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet's default codec compresses ID and amount columns much less effectively.
COMPRESSION_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="tillmark-")).as_uri()
    Folder(spark, temp_dir).remove_at_exit()
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillmark/{prefix}-{uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint so that it can be reused without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def spill(
    rows: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to `pin` for line-level data that benefits from column pruning.

    The files are written to a new directory that is removed when the application exits. Upstream shuffle files are
    no longer needed, so they are deleted immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spill")
    with eager_shuffle_cleanup(spark):
        rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)
