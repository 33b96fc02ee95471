"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory, and nothing is overwritten or deleted. A release is a small numbered JSON
manifest that lists each table's directories. Readers see the latest release, so a failed job exposes no partial
writes and running readers keep a consistent snapshot. A warehouse supports only one writer at a time.
"""

import hashlib
import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillmark.operators.blocks import BucketedBlocks, open_blocks, write_blocks
from tillmark.operators.joins import LookupTable, measure_table_bytes
from tillmark.operators.lineage import (
    COMPRESSION_CODEC,
    new_scratch_path,
    eager_shuffle_cleanup,
)
from tillmark.sources.folder import Folder

LOG = logging.getLogger(__name__)

# Partition column for writes with `in_parts=True`. It selects the subdirectory and isn't stored in the data files.
PARTITION_COLUMN = "part"

_MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class Table:
    paths: list[str]
    schema: str
    description: str
    size: int | None = None
    blocks: int | None = None


@dataclass(frozen=True)
class Findings:
    """An auxiliary table derived from a job's result and published alongside it."""

    name: str
    description: str
    derive: Callable[[DataFrame], DataFrame]


class Warehouse:
    """A snapshot of the latest release at `root` when opened, plus this instance's unpublished writes.

    If `root` is omitted, a new warehouse is created in the cluster's shared scratch directory. `notes` holds metadata
    that is published together with the tables, such as which loads they contain.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._releases = Folder(
            spark, f"{root or new_scratch_path(spark, 'warehouse')}/_releases"
        )
        self.root = self._releases.location().rpartition("/")[0]
        self.release = self._latest_release()
        manifest = (
            json.loads(self._releases.read_text(_release_file_name(self.release)))
            if self.release
            else {}
        )
        self.tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.notes = manifest.get("notes", {})

    def _latest_release(self) -> int:
        """Find the latest release number by exponential search, which relies on release numbers having no gaps."""

        def is_missing(release: int) -> bool:
            return not self._releases.has(_release_file_name(release))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given `paths` from its current or earlier versions."""
        if name not in self.tables:
            raise KeyError(f"{self.root} has no table {name}")
        table = self.tables[name]
        return self.spark.read.schema(table.schema).parquet(
            *(table.paths if paths is None else paths)
        )

    def as_lookup(
        self, name: str, join_keys: Sequence[str], *columns: str
    ) -> LookupTable:
        """Return the given columns as a lookup table. `join_keys` must be unique in the table."""
        return LookupTable(
            self.read(name).selectExpr(*join_keys, *columns), join_keys, self.size(name)
        )

    def size(self, name: str) -> int:
        """Return the table's uncompressed size in bytes. It is saved in the manifest so later joins can reuse it."""
        if self.tables[name].size is None:
            self.tables[name] = replace(
                self.tables[name], size=measure_table_bytes(self.read(name))
            )
        return self.tables[name].size

    def version(self, *names: str) -> str:
        """Return a short hash that changes whenever any of the named tables changes."""
        paths = [self.tables[name].paths for name in names if name in self.tables]
        return hashlib.sha256(json.dumps(paths).encode()).hexdigest()[:16]

    def write(
        self,
        name: str,
        df: DataFrame,
        description: str,
        retained_paths: Sequence[str] = (),
        in_parts: bool = False,
    ) -> DataFrame:
        """Replace a table with `df` plus its existing directories in `retained_paths`. Returns the rows written.

        With `in_parts`, the output is partitioned by the `part` column, and each partition can later be replaced
        independently.
        """
        path = f"{self.root}/{name}/{uuid4().hex}"
        with eager_shuffle_cleanup(self.spark):
            df.write.parquet(
                path,
                partitionBy=PARTITION_COLUMN if in_parts else None,
                compression=COMPRESSION_CODEC,
            )
        if in_parts:
            partition_paths = [
                f"{path}/{entry}"
                for entry in Folder(self.spark, path).names()
                if entry.startswith(f"{PARTITION_COLUMN}=")
            ]
            df = df.drop(PARTITION_COLUMN)
            paths = partition_paths if partition_paths or retained_paths else [path]
        else:
            paths = [path]
        self.tables[name] = Table(
            [*retained_paths, *paths], _schema_ddl(df), description
        )
        return self.read(name, paths)

    def write_in_blocks(
        self,
        name: str,
        df: DataFrame,
        description: str,
        block_id: Column,
        num_blocks: int,
    ) -> DataFrame:
        """Replace a table with `df`, bucketed into blocks so later joins can avoid shuffling it; see `as_blocks`."""
        path = f"{self.root}/{name}/{uuid4().hex}"
        write_blocks(df, block_id, num_blocks, path)
        self.tables[name] = Table(
            [path], _schema_ddl(df), description, blocks=num_blocks
        )
        return self.read(name)

    def as_blocks(self, name: str, df: DataFrame) -> BucketedBlocks | None:
        """Return the table's blocks if it was written in blocks and `df` is a plain read of it, otherwise None."""
        table = self.tables.get(name)
        if (
            table is None
            or table.blocks is None
            or not df.sameSemantics(self.read(name))
        ):
            return None
        return open_blocks(self.spark, table.paths[0], table.schema, table.blocks)

    def append(
        self, name: str, df: DataFrame, description: str, in_parts: bool = False
    ) -> DataFrame:
        """Append `df` to a table, creating the table if it doesn't exist. Returns the rows written."""
        return self.write(
            name,
            df,
            description,
            self.tables[name].paths if name in self.tables else (),
            in_parts,
        )

    def report(self, name: str, findings_df: DataFrame, description: str) -> DataFrame:
        """Write a findings table in full and log its first rows."""
        written_df = self.write(name, findings_df, description)
        if LOG.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in written_df.take(_MAX_LOGGED_ROWS)
            )
            LOG.info("%s: %s%s", name, description, preview or " None found.")
        return written_df

    def publish(self) -> None:
        """Atomically commit all pending writes as a new release. Fails if another job has published in the meantime."""
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "notes": self.notes,
        }
        self._releases.add_text(
            _release_file_name(self.release + 1), json.dumps(manifest, indent=1)
        )
        self.release += 1
        LOG.info("published release %d of %s", self.release, self.root)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


def _release_file_name(release: int) -> str:
    return f"{release:010d}.json"


def publish_table(
    df: DataFrame, root: str | None, name: str, description: str, *findings: Findings
) -> DataFrame:
    """Write and publish a result table, along with findings tables derived from the written data."""
    warehouse = Warehouse(df.sparkSession, root)
    written_df = warehouse.write(name, df, description)
    for finding in findings:
        warehouse.report(finding.name, finding.derive(written_df), finding.description)
    warehouse.publish()
    return written_df
