"""Load source CSV extracts into the staging layer as raw string columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, lit, regexp_count

from tillmark.functions.arithmetic import null_to_zero, sum_if
from tillmark.operators.checks import require
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import (
    create_local_dataframe,
    aggregate_and_unpivot,
    union_all,
)
from tillmark.sources.csv_files import read_csv, count_raw_lines
from tillmark.sources.folder import Folder
from tillmark.sources.staging import REGION_MAP, staging_schema
from tillmark.sources.warehouse import Warehouse

# Sales regions and their abbreviations in the targets sheet.
_REGION_ABBREVIATIONS = {
    "Central": "Ctrl",
    "East": "Est",
    "South": "Sth",
    "West": "Wst",
}


@dataclass(frozen=True)
class LayerPaths:
    """Paths of the staging layer (raw tables) and the core layer (star schema)."""

    staging: str
    core: str


def init_layers(spark: SparkSession, root: str) -> LayerPaths:
    """Create the staging and core directories under `root` if they don't exist."""
    layers = LayerPaths(f"{root}/staging", f"{root}/core")
    for path in (layers.staging, layers.core):
        Folder(spark, path).create()
    return layers


def default_region_map(spark: SparkSession) -> DataFrame:
    """Build a mapping from common region spellings to canonical names, for sites that don't supply their own."""
    spellings = [
        (spelling, region)
        for region, abbreviation in _REGION_ABBREVIATIONS.items()
        for spelling in (
            region,
            region.lower(),
            region.upper(),
            region[0],
            f"{region} Region",
            abbreviation,
        )
    ]
    return create_local_dataframe(spark, spellings, staging_schema(REGION_MAP))


def _load_extract(
    layer: Warehouse, line_breaks: bool, table: str, path: str
) -> DataFrame:
    """Load one extract and reconcile line counts: each source line must start a row or continue a multiline value."""
    line_stats = count_raw_lines(layer.spark, path)
    raw_df = read_csv(layer.spark, path, staging_schema(table), line_breaks, line_stats)
    staged_df = layer.write(table, raw_df, f"As delivered in {path}.")
    require(not line_stats.open_quote, f"a quoted value in {path} is never closed")
    row_text = concat_ws(",", *staged_df.columns)
    line_break_count = sum_if(
        row_text.contains("\n") | row_text.contains("\r"),
        regexp_count(row_text, lit(r"[\r\n]+")),
    )
    row_count, loaded_line_count = staged_df.agg(
        count("*"), count("*") + null_to_zero(line_break_count)
    ).first()
    source_line_count = line_stats.lines
    require(
        loaded_line_count == source_line_count,
        f"{path} has {source_line_count} lines, but the {row_count} rows loaded from it cover {loaded_line_count}",
    )
    return staged_df


def _compute_control_totals(staged_df: DataFrame, feed: str) -> DataFrame:
    aggs_by_column = {
        name: {
            "row_count": "count(*)",
            "null_count": f"count_if({name} IS NULL)",
            "empty_count": f"count_if({name} = '')",
            "total_chars": f"coalesce(sum(length({name})), 0)",
        }
        for name in staged_df.columns
    }
    return aggregate_and_unpivot(staged_df, "column_name", aggs_by_column).select(
        lit(feed).alias("feed"), "*"
    )


def stage_extracts(
    spark: SparkSession,
    extracts: Mapping[str, str],
    root: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Load CSV extracts, given as a mapping of staging table to path, into the staging layer under `root`.

    The tables are replaced atomically once all of them reconcile with their source files. Returns control totals per
    feed and column for comparison with the sender's. Files with only single-line records are split across tasks. If
    `line_breaks` is False, a value containing a line break raises an error.
    """
    layer = Warehouse(spark, init_layers(spark, root).staging)
    staged_dfs = run_concurrently(
        spark,
        [
            partial(_load_extract, layer, line_breaks, *extract)
            for extract in extracts.items()
        ],
    )
    if REGION_MAP not in layer.tables:
        layer.write(
            REGION_MAP, default_region_map(spark), "The usual spellings of each region."
        )
    layer.publish()
    feeds = [table.removeprefix("staging_") for table in extracts]
    return union_all(
        _compute_control_totals(df, feed)
        for df, feed in zip(staged_dfs, feeds, strict=True)
    )
