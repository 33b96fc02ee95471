"""Data quality checks for the uniqueness and foreign key constraints that a database would enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit, shiftright, struct

from tillmark.operators.frames import union_all
from tillmark.operators.joins import LookupTable, null_safe_join, lookup


class CheckFailed(Exception):
    """Raised when the data violates a constraint that must hold before publishing."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise CheckFailed(message)


def excess_rows(key_columns: Sequence[str]) -> Column:
    """Return an aggregate that counts duplicate rows beyond the first per key, treating null as a key value."""
    return count("*") - count_distinct(struct(*key_columns))


def aggregate_by_key_range(
    df: DataFrame, key_column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each range of 64 integer keys, with an `excess` duplicate count equivalent to `excess_rows`.

    Each range's keys are tracked in a 64-bit bitmap, so dense keys are checked without shuffling one row per key.
    """
    distinct_count = (
        f"coalesce(bit_count(bit_or(shiftleft(1L, int({key_column} & 63)))), 1)"
    )
    return df.groupBy(shiftright(key_column, 6)).agg(
        expr(f"count(*) - {distinct_count} AS excess"), *aggregates
    )


def count_orphans(df: DataFrame, parents: Mapping[str, LookupTable]) -> dict[str, int]:
    """Count the orphan rows for each parent table and, under `any`, the rows missing at least one parent.

    Distinct keys are checked first, so the full DataFrame is joined only to parents that are missing a key.
    """

    def find_unmatched_keys(name: str, parent: LookupTable) -> DataFrame:
        # Avoid an anti join, which Spark would push down below the deduplication.
        parent_df = parent.table.withColumn("_known", lit(True)).hint("merge")
        unmatched_df = null_safe_join(
            df.select(*parent.keys).distinct(), parent_df, parent.keys
        ).filter("_known IS NULL")
        return unmatched_df.select(lit(name).alias("parent"))

    zero_counts = dict.fromkeys([*parents, "any"], 0)
    failed_parents = (
        union_all(find_unmatched_keys(*item) for item in parents.items())
        .distinct()
        .collect()
    )
    return (
        zero_counts
        | _count_orphan_rows(df, {name: parents[name] for (name,) in failed_parents})
        if failed_parents
        else zero_counts
    )


def _count_orphan_rows(
    df: DataFrame, parents: Mapping[str, LookupTable]
) -> dict[str, int]:
    flagged_parents = [
        replace(parent, table=parent.table.withColumn(name, lit(True)))
        for name, parent in parents.items()
    ]
    orphan_conditions = {name: f"`{name}` IS NULL" for name in parents}
    orphan_conditions["any"] = " OR ".join(orphan_conditions.values())
    count_exprs = (
        f"count_if({condition}) AS `{name}`"
        for name, condition in orphan_conditions.items()
    )
    return lookup(df, *flagged_parents).selectExpr(*count_exprs).first().asDict()
