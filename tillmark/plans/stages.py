"""Warehouse build stages. Each stage writes and validates its tables, and leaves publishing to the caller."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillmark.functions.arithmetic import null_to_zero
from tillmark.operators.blocks import (
    BLOCK_COLUMN,
    BucketedBlocks,
    is_large_row_count,
    joining_in_blocks,
    use_small_splits,
    store_blocks,
    estimate_task_count,
)
from tillmark.operators.checks import (
    aggregate_by_key_range,
    count_orphans,
    excess_rows,
    require,
)
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.joins import (
    LookupTable,
    fits_broadcast,
    lookup,
    lookup_in_blocks,
)
from tillmark.operators.lineage import pin
from tillmark.sources.merge import in_key_ranges
from tillmark.sources.staging import ORDERS, RETURNS, TARGETS, TEXT_COLUMNS, read_staged
from tillmark.sources.warehouse import PARTITION_COLUMN, Warehouse
from tillmark.star.calendar import build_date_dimension
from tillmark.star.cleaning import (
    LINE_KEY,
    classify_and_number_orders,
    clean_lines,
    rejected_rows,
    returned_orders,
)
from tillmark.star.dimensions import (
    DIMENSIONS,
    Dimension,
    deduplicate_members,
    assign_surrogate_keys,
)
from tillmark.star.facts import (
    DENORMALIZED_ATTRIBUTES,
    LINE_FACT_COLUMNS,
    date_runs,
    partition_by_date,
    return_facts,
    to_partial_return_facts,
)
from tillmark.star.model import get_reporting_window
from tillmark.star.tables import (
    DIM_DATE,
    FACT_ORDER_LINE,
    FACT_RETURN,
    FACT_TARGET,
    ORDERS_CLEAN,
    REJECTED,
    RETURNS_CLEAN,
    STAR_TABLES,
    StarTable,
)
from tillmark.star.targets import (
    THOUSANDS_LABEL,
    classify_targets,
    audit_sheet,
    target_facts,
)

AUDITS = "audits"
_ORPHANS = "orphans"

# Data quality reports for the targets sheet, mapping table name to description.
SHEET_REPORTS = {
    "targets_file_audit": "The sheet's rows by spelling and in total.",
    "unmapped_target_spellings": "Region spellings that the crosswalk lacks.",
    "unused_target_rows": "Rows of the targets sheet that set no target.",
    "targets_repaired_from_thousands": "Targets that were supplied in thousands.",
}

_DIMENSION_ROWS_PER_PARTITION = 1_000_000


def _parent_key_lookup(warehouse: Warehouse, parent: str, key: str) -> LookupTable:
    if (key,) in STAR_TABLES[parent].keys:
        return warehouse.as_lookup(parent, [key])
    return LookupTable(warehouse.read(parent).select(key).distinct(), [key])


def orphans_of(warehouse: Warehouse, table: StarTable) -> dict[str, int]:
    """Count a table's orphan rows for each parent in the warehouse, and under `any` for at least one parent.

    Counts are cached in the warehouse notes by table version, so the same files are never checked twice.
    """
    existing_parents = [name for name in table.parents if name in warehouse.tables]
    if not existing_parents:
        return {"any": 0}
    version = warehouse.version(table.name, *existing_parents)
    cache = warehouse.notes.setdefault(_ORPHANS, {})
    if version not in cache.get(table.name, {}):
        parent_lookups = {
            name: _parent_key_lookup(warehouse, name, table.parents[name])
            for name in existing_parents
        }
        cache[table.name] = {
            version: count_orphans(warehouse.read(table.name), parent_lookups)
        }
    return cache[table.name][version]


def _compute_audit_totals(table: StarTable, df: DataFrame) -> DataFrame:
    amount = F.sum(table.amount) if table.amount else lit(None)
    row_count = count("*")
    duplicate_count = sum((excess_rows(key) for key in table.keys), lit(0))
    if table.keys == ((LINE_KEY,),):
        df = aggregate_by_key_range(
            df, LINE_KEY, row_count.alias("size"), amount.alias("amount")
        )
        row_count = null_to_zero(F.sum("size"))
        amount = F.sum("amount")
        duplicate_count = null_to_zero(F.sum("excess"))
    return df.agg(
        row_count.alias("row_count"),
        amount.cast("string").alias("amount"),
        duplicate_count.alias("key_violations"),
    )


def _plan_line_blocks(spark: SparkSession, lines: int) -> tuple[Column, int]:
    """Return an expression that assigns each line to a block of consecutive line keys, and the number of blocks."""
    num_blocks = estimate_task_count(spark, lines)
    return expr(f"{LINE_KEY} div {lines // num_blocks + 1}"), num_blocks


def store(
    warehouse: Warehouse, table: StarTable, rows: DataFrame, lines: int = 0
) -> DataFrame:
    """Write and audit a table, failing on duplicate keys or orphan rows. The audit is saved in the warehouse notes.

    For order lines that have line keys and will be joined later, pass their approximate row count as `lines`.
    If that count is large, the table is written in blocks.
    """
    if is_large_row_count(lines):
        written_df = warehouse.write_in_blocks(
            table.name, rows, table.grain, *_plan_line_blocks(warehouse.spark, lines)
        )
    else:
        written_df = warehouse.write(
            table.name, rows, table.grain, in_parts=PARTITION_COLUMN in rows.columns
        )
    totals_df = _compute_audit_totals(table, written_df)
    audit, orphan_counts = run_concurrently(
        warehouse.spark, [totals_df.first, partial(orphans_of, warehouse, table)]
    )
    require(
        audit.key_violations == 0,
        f"{table.name} has {audit.key_violations} rows that repeat a key",
    )
    require(
        orphan_counts["any"] == 0,
        f"{table.name} has rows without a parent: {orphan_counts}",
    )
    warehouse.notes.setdefault(AUDITS, {})[table.name] = audit.asDict() | {
        "orphan_rows": orphan_counts["any"]
    }
    return written_df


def require_row_counts_match(staged: int, clean: int, rejected: int) -> None:
    require(
        staged == clean + rejected,
        f"{staged} rows were staged, but {clean} are clean and {rejected} rejected",
    )


def write_clean_orders(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Classify each raw order row once, then write the clean lines with their keys and quarantine the rejected rows."""
    classified_df = classify_and_number_orders(staged, get_reporting_window(warehouse))
    staged_count = staged.count()
    clean_df, rejected_df = run_concurrently(
        warehouse.spark,
        [
            partial(
                store,
                warehouse,
                ORDERS_CLEAN,
                clean_lines(classified_df, LINE_KEY),
                staged_count,
            ),
            partial(store, warehouse, REJECTED, rejected_rows(classified_df)),
        ],
    )
    require_row_counts_match(
        staged_count,
        *run_concurrently(warehouse.spark, [clean_df.count, rejected_df.count]),
    )
    return clean_df


def write_clean_returns(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    return store(
        warehouse, RETURNS_CLEAN, in_key_ranges(returned_orders(staged), ["order_id"])
    )


def write_clean_feeds(warehouse: Warehouse, staging: str) -> DataFrame:
    """Clean and write orders and returns concurrently, and return the clean order lines."""
    orders_df, returns_df = (
        read_staged(warehouse.spark, staging, table) for table in (ORDERS, RETURNS)
    )
    writers = [
        partial(write_clean_orders, warehouse, orders_df),
        partial(write_clean_returns, warehouse, returns_df),
    ]
    return run_concurrently(warehouse.spark, writers)[0]


def write_calendar(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Write the date dimension and validate that it has no gaps or nulls and covers every clean line's order date."""
    window = get_reporting_window(warehouse)
    dates_df = store(warehouse, DIM_DATE, build_date_dimension(warehouse.spark, window))
    stats_df = dates_df.dropna().selectExpr(
        "count(*)", "datediff(max(date_key), min(date_key)) + 1"
    )
    missing_dates_df = (
        clean.selectExpr("order_date AS date_key")
        .distinct()
        .subtract(dates_df.select("date_key"))
    )
    (complete_days, span_days), missing_count = run_concurrently(
        warehouse.spark, [stats_df.first, missing_dates_df.count]
    )
    require(
        complete_days == span_days == window.days,
        f"the calendar has {complete_days} complete days over a span of {span_days}",
    )
    require(
        missing_count == 0, f"{missing_count} order dates are missing from the calendar"
    )
    return dates_df


def write_dimension(
    warehouse: Warehouse, clean: DataFrame, dimension: Dimension
) -> DataFrame:
    with use_small_splits(warehouse.spark):
        members_df = assign_surrogate_keys(
            deduplicate_members(clean, dimension), dimension
        )
    partitioned_df = members_df.withColumn(
        PARTITION_COLUMN, expr(f"{dimension.key} div {_DIMENSION_ROWS_PER_PARTITION}")
    )
    return store(warehouse, STAR_TABLES[dimension.table], partitioned_df)


def write_dimensions(
    warehouse: Warehouse, clean: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Write the date dimension and the given dimensions concurrently."""
    writers = [
        partial(write_dimension, warehouse, clean, dimension)
        for dimension in dimensions
    ]
    run_concurrently(
        warehouse.spark, [*writers, partial(write_calendar, warehouse, clean)]
    )


def _build_key_lookups(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> list[LookupTable]:
    def build_dimension_lookup(dimension: Dimension) -> LookupTable:
        denormalized_columns = [
            name for name in dimension.descriptions if name in DENORMALIZED_ATTRIBUTES
        ]
        return warehouse.as_lookup(
            dimension.table, dimension.natural_key, dimension.key, *denormalized_columns
        )

    build_returns_lookup = partial(
        warehouse.as_lookup, RETURNS_CLEAN.name, ["order_id"], "true AS is_returned"
    )
    return run_concurrently(
        warehouse.spark,
        [
            *(partial(build_dimension_lookup, dimension) for dimension in dimensions),
            build_returns_lookup,
        ],
    )


def with_keys(
    warehouse: Warehouse, clean: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add surrogate keys, the `is_returned` flag and the dimensions' `DENORMALIZED_ATTRIBUTES` to clean lines.

    Lines that have a line key are in date order, which must be preserved or every task would write to every fact
    partition. If a lookup table is too large to broadcast, large inputs are joined in blocks of consecutive line keys,
    reusing the stored blocks when available. Small inputs use a shuffle join and are then rebalanced by date.
    """

    def prepare_for_join(df: DataFrame) -> DataFrame:
        attribute_columns = (
            name for dimension in dimensions for name in dimension.descriptions
        )
        return df.drop("src_row_id", *attribute_columns).withColumnRenamed(
            "order_date", "date_key"
        )

    lookup_tables = _build_key_lookups(warehouse, dimensions)
    lines_df = prepare_for_join(clean)
    if LINE_KEY not in lines_df.columns or all(map(fits_broadcast, lookup_tables)):
        keyed_df = lookup(lines_df, *lookup_tables)
    elif stored_blocks := warehouse.as_blocks(ORDERS_CLEAN.name, clean):
        keyed_df = lookup_in_blocks(
            BucketedBlocks(prepare_for_join(stored_blocks.rows), stored_blocks.count),
            *lookup_tables,
        )
    elif is_large_row_count(row_count := clean.count()):
        block_id, num_blocks = _plan_line_blocks(warehouse.spark, row_count)
        keyed_df = lookup_in_blocks(
            store_blocks(lines_df.withColumn(BLOCK_COLUMN, block_id), num_blocks),
            *lookup_tables,
        )
    else:
        keyed_df = lookup(lines_df, *lookup_tables).hint("rebalance", "date_key")
    return keyed_df.fillna(False, "is_returned")


def line_facts(
    warehouse: Warehouse,
    clean: DataFrame,
    denormalized_columns: Sequence[str] = DENORMALIZED_ATTRIBUTES,
) -> DataFrame:
    """Build fact rows from stored clean lines, ready for a partitioned write inside `joining_in_blocks`."""
    tasks = [
        partial(with_keys, warehouse, clean),
        partial(date_runs, clean.select("order_date")),
    ]
    keyed_df, date_ranges = run_concurrently(warehouse.spark, tasks)
    return partition_by_date(
        keyed_df.select(*LINE_FACT_COLUMNS, *denormalized_columns), date_ranges
    )


def write_line_fact(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    with joining_in_blocks(warehouse.spark):
        return store(warehouse, FACT_ORDER_LINE, line_facts(warehouse, clean)).select(
            *LINE_FACT_COLUMNS
        )


def write_return_fact(warehouse: Warehouse, keyed_lines_df: DataFrame) -> DataFrame:
    """Write the return fact table, and report the number of returned orders that are unknown or fully quarantined."""
    returns_df = warehouse.read(RETURNS_CLEAN.name)
    facts_df = store(
        warehouse,
        FACT_RETURN,
        in_key_ranges(
            return_facts(to_partial_return_facts(keyed_lines_df), returns_df),
            ["order_id"],
        ),
    )
    unmatched_count_df = returns_df.join(facts_df, "order_id", "anti").selectExpr(
        "count(*) AS orders"
    )
    warehouse.report(
        "returns_without_lines",
        unmatched_count_df,
        "Returned orders that have no clean line.",
    )
    return facts_df


def write_target_fact(warehouse: Warehouse, sheet_df: DataFrame) -> DataFrame:
    """Write the target fact table, and report the data quality issues that the sheet's owners should correct."""
    classified_df = pin(classify_targets(sheet_df))
    targets_df = store(warehouse, FACT_TARGET, target_facts(classified_df))
    unmapped_by_spelling = classified_df.filter("finding = 'unmapped'").groupBy(
        "raw_spelling"
    )
    report_dfs = {
        "targets_file_audit": audit_sheet(sheet_df),
        "unmapped_target_spellings": unmapped_by_spelling.agg(
            count("*").alias("row_count")
        ),
        "unused_target_rows": classified_df.filter("finding <> 'usable'").select(
            "finding", *TEXT_COLUMNS[TARGETS]
        ),
        "targets_repaired_from_thousands": targets_df.filter(
            col("supplied_units") == THOUSANDS_LABEL
        ),
    }
    writers = [
        partial(warehouse.report, name, df, SHEET_REPORTS[name])
        for name, df in report_dfs.items()
    ]
    run_concurrently(warehouse.spark, writers)
    return targets_df
