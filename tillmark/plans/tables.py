"""Jobs that build a single warehouse table and its upstream dependencies from staging.

Each job validates its tables, publishes them at `output` (by default a new directory in the cluster's shared storage)
and returns the requested table. Rerunning a job replaces what it previously published.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.lineage import spill
from tillmark.plans import stages
from tillmark.sources.staging import ORDERS, RETURNS, read_staged
from tillmark.sources.warehouse import Warehouse
from tillmark.star.cleaning import classify_orders, clean_lines, rejected_rows
from tillmark.star.dimensions import CUSTOMER, GEOGRAPHY, PRODUCT
from tillmark.star.tables import FACT_TARGET, REJECTED, STAR_TABLES
from tillmark.star.targets import read_mapped_sheet

_KEYED_TABLES = STAR_TABLES.keys() - {FACT_TARGET.name}


@contextmanager
def _publish_on_exit(spark: SparkSession, output: str | None) -> Iterator[Warehouse]:
    """Yield a warehouse and publish it on exit. Raise if stale tables remain, since their keys may no longer match."""
    warehouse = Warehouse(spark, output)
    previous_paths = {
        name: table.paths
        for name, table in warehouse.tables.items()
        if name in _KEYED_TABLES
    }
    yield warehouse
    stale_tables = [
        name
        for name, paths in previous_paths.items()
        if paths == warehouse.tables[name].paths
    ]
    if stale_tables:
        raise ValueError(
            f"{output} also holds {', '.join(stale_tables)}: rebuild the whole warehouse, or use another folder"
        )
    warehouse.publish()


def _clean(spark: SparkSession, staging: str) -> DataFrame:
    return clean_lines(classify_orders(read_staged(spark, staging, ORDERS)))


def quarantine_order_lines(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid order rows for auditing, keeping their raw values and one rejection reason per row."""
    staged_df = read_staged(spark, staging, ORDERS)
    classified_df = classify_orders(staged_df)
    with _publish_on_exit(spark, output) as warehouse:
        write_rejected = partial(
            stages.store, warehouse, REJECTED, rejected_rows(classified_df)
        )
        rejected_df, staged_count, clean_count = run_concurrently(
            spark, [write_rejected, staged_df.count, clean_lines(classified_df).count]
        )
        stages.require_row_counts_match(staged_count, clean_count, rejected_df.count())
    return rejected_df


def clean_order_lines(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Cast, repair and assign keys to valid order rows. The quarantine table is replaced in the same release."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_clean_orders(warehouse, read_staged(spark, staging, ORDERS))


def clean_returns(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the return notices to one row per returned order."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_clean_returns(
            warehouse, read_staged(spark, staging, RETURNS)
        )


def build_dim_date(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension and validate that it covers every clean line's order date."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_calendar(warehouse, _clean(spark, staging))


def build_dim_customer(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the customer dimension, including a masked name for users without access to the real name."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_dimension(warehouse, _clean(spark, staging), CUSTOMER)


def build_dim_product(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension, with one description per product."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_dimension(warehouse, _clean(spark, staging), PRODUCT)


def build_dim_geography(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the geography dimension from the order lines' shipping locations."""
    with _publish_on_exit(spark, output) as warehouse:
        return stages.write_dimension(warehouse, _clean(spark, staging), GEOGRAPHY)


def build_fact_order_line(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the line-grain sales fact table, along with the clean tables and dimensions it depends on."""
    with _publish_on_exit(spark, output) as warehouse:
        clean_df = stages.write_clean_feeds(warehouse, staging)
        stages.write_dimensions(warehouse, clean_df)
        return stages.write_line_fact(warehouse, clean_df)


def build_fact_return(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Build the order-grain return fact table and its dimensions. It needs no line keys, so the lines aren't sorted."""
    dimensions = (CUSTOMER, GEOGRAPHY)
    dimension_columns = [
        name
        for dimension in dimensions
        for name in dimension.natural_key + dimension.descriptions
    ]
    clean_df = spill(
        _clean(spark, staging).select(
            "order_id", "order_date", "sales", "profit", "quantity", *dimension_columns
        )
    )
    with _publish_on_exit(spark, output) as warehouse:
        write_returns = partial(
            stages.write_clean_returns, warehouse, read_staged(spark, staging, RETURNS)
        )
        run_concurrently(
            spark,
            [
                write_returns,
                partial(stages.write_dimensions, warehouse, clean_df, dimensions),
            ],
        )
        return stages.write_return_fact(
            warehouse, stages.with_keys(warehouse, clean_df, dimensions)
        )


def build_fact_target(
    spark: SparkSession, staging: str, output: str | None = None
) -> DataFrame:
    """Clean the targets sheet into one revenue target per region and year, and report the unusable rows.

    Targets share no keys with the other tables, so `output` can be an existing star schema that only needs its targets
    reloaded from a corrected sheet.
    """
    warehouse = Warehouse(spark, output)
    targets_df = stages.write_target_fact(warehouse, read_mapped_sheet(spark, staging))
    warehouse.publish()
    return targets_df
