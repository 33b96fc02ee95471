"""Grouping helpers that Spark lacks: multi-level aggregation, gap filling and latest record per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tillmark.operators.frames import explode_literals

GroupingLevels = Mapping[str, Sequence[str]]
"""Maps each aggregation level's name to its grouping columns."""

YEAR_AND_TOTAL_LEVELS: GroupingLevels = {"year": ["year"], "total": []}


def get_level_columns(levels: GroupingLevels) -> list[str]:
    """Return the distinct grouping columns across all levels."""
    return list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )


def aggregate_by_levels(
    df: DataFrame, levels: GroupingLevels, *aggregates: Column, each: Sequence[str] = ()
) -> DataFrame:
    """Aggregate with one grouping set per level, adding the `each` columns to every set.

    Columns outside a level's grouping set are null. The `level` column distinguishes these from null group keys.
    """
    group_cols = [*each, *get_level_columns(levels)]
    grouping_sets = {
        level: [*each, *level_cols] for level, level_cols in levels.items()
    }
    when_clauses = " ".join(
        f"WHEN {_grouping_id(group_cols, cols)} THEN '{level}'"
        for level, cols in grouping_sets.items()
    )
    level_label = F.expr(f"CASE grouping_id() {when_clauses} END AS level")
    return df.groupingSets(list(grouping_sets.values()), *group_cols).agg(
        level_label, *aggregates
    )


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(columns))
        if name not in grouping_set
    )


def explode_levels(df: DataFrame, levels: GroupingLevels) -> DataFrame:
    """Replicate each row per level, adding a `level` column and nulling the grouping columns that the level omits.

    Unlike grouping sets, this preserves the input partitioning, so the result can be grouped without a shuffle.
    """
    masked_cols = {
        name: when(
            col("level").isin([level for level in levels if name in levels[level]]),
            col(name),
        )
        for name in get_level_columns(levels)
        if any(name not in level_cols for level_cols in levels.values())
    }
    return df.withColumn("level", explode_literals(levels)).withColumns(masked_cols)


def repartition_and_explode_levels(
    df: DataFrame, levels: GroupingLevels, partition_key: str
) -> DataFrame:
    """Repartition by `partition_key`, then apply `explode_levels`.

    The input should be pre-aggregated to a few rows per key. The partition count is set explicitly because Spark
    would otherwise size the partitions for the row count before the explode.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return explode_levels(df.repartition(num_partitions, partition_key), levels)


def ensure_total_row(summary_df: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Ensure that a `total` row exists even for empty input, filling null `counts` columns with zero."""
    total_df = summary_df.sparkSession.sql("VALUES ('total') AS levels(level)")
    return summary_df.join(total_df, "level", "full").fillna(0, list(counts))


def fill_missing_steps(
    df: DataFrame, group_cols: Sequence[str], step_col: str, num_steps: int
) -> DataFrame:
    """Return one row per group for every step from 0 to `num_steps` - 1, with null values for missing steps.

    `df` must have at most one row per group and step, so no group collects more than `num_steps` rows.
    """
    value_cols = [name for name in df.columns if name not in (*group_cols, step_col)]
    values_by_step = map_from_entries(
        collect_list(struct(step_col, struct(*value_cols)))
    )
    series = transform(
        sequence(lit(0), lit(num_steps - 1)),
        lambda index: try_element_at("known", index),
    )
    filled_df = (
        df.groupBy(*group_cols)
        .agg(values_by_step.alias("known"))
        .select(*group_cols, posexplode(series).alias(step_col, "values"))
    )
    return filled_df.select(*group_cols, step_col, "values.*")


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by `time_col`, breaking ties by `value_cols` ascending, nulls last."""
    versions_df = df.groupBy(*key_cols, *value_cols).agg(
        F.max(time_col).alias(time_col)
    )
    tiebreakers = [expr for name in value_cols for expr in (isnull(name), col(name))]
    deduped_df = versions_df.groupBy(*key_cols, time_col).agg(
        min_by(struct(*value_cols), struct(*tiebreakers)).alias("winner")
    )
    latest_df = deduped_df.groupBy(*key_cols).agg(
        max_by("winner", time_col).alias("winner"), F.max(time_col).alias(time_col)
    )
    return latest_df.select(*key_cols, "winner.*", time_col)
