"""Test the distributed operators against plain Python and standard window functions."""

import random
import statistics
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count,
    dense_rank,
    desc_nulls_last,
    isnotnull,
    ntile,
    row_number,
    spark_partition_id,
    when,
)

from tests.comparison import assert_same_rows, get_query_plan
from tillmark.operators.checks import count_orphans
from tillmark.operators.concurrency import run_concurrently
from tillmark.operators.frames import create_local_dataframe
from tillmark.operators.grouping import (
    repartition_and_explode_levels,
    aggregate_by_levels,
    fill_missing_steps,
    get_latest_by_key,
    ensure_total_row,
)
from tillmark.operators.joins import (
    LookupTable,
    get_broadcast_threshold,
    lookup,
    measure_table_bytes,
)
from tillmark.operators.lineage import get_checkpoint_dir
from tillmark.operators.ordering import (
    with_running_total,
    with_dense_rank,
    exact_median,
    with_row_numbers,
    tile,
)


@pytest.fixture(scope="module")
def amounts(spark):
    """Return a DataFrame skewed towards one team and one amount, with nulls in both columns."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "cold", None]),
            rng.choice([7, 7, None, rng.randrange(-50, 500)]),
        )
        for row_id in range(1203)
    ]
    rows += [(2000, "even", 1), (2001, "even", 4), (2002, "void", None)]
    return create_local_dataframe(
        spark, rows, "id int, team string, amount bigint"
    ).repartition(5, "id")


def test_row_numbers_across_partitions_match_global_window(amounts, as_if_large):
    order_by = [desc_nulls_last("amount"), "id"]
    ranked_df = with_row_numbers(amounts, order_by, after=10)
    assert_same_rows(
        ranked_df,
        amounts.withColumn(
            "position", row_number().over(Window.orderBy(*order_by)) + 10
        ),
    )
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < amounts.count() / 4
    )


@pytest.mark.parametrize("within", [(), ("team",)])
def test_running_total_accumulates_across_partitions(amounts, as_if_large, within):
    order_by = [asc_nulls_first("amount"), "id"]
    window = Window.partitionBy(*within).orderBy(*order_by)
    expected_df = amounts.withColumns(
        {"position": row_number().over(window), "running": F.sum("amount").over(window)}
    )
    assert_same_rows(
        with_running_total(amounts, order_by, "amount", within), expected_df
    )


def test_ties_share_dense_rank_and_running_total(amounts, as_if_large):
    window = Window.partitionBy("team").orderBy(desc_nulls_last("amount"))
    window_exprs = {"position": dense_rank(), "running": F.sum("amount")}
    expected_columns = {
        name: when(isnotnull("amount"), expr.over(window))
        for name, expr in window_exprs.items()
    }
    assert_same_rows(
        with_dense_rank(amounts, "amount", ["team"]),
        amounts.withColumns(expected_columns),
    )


@pytest.mark.parametrize("total", [1, 4, 5, 13])
def test_tile_matches_ntile(spark, total):
    tiles_df = spark.range(1, total + 1).select(
        tile("id", total, 5), ntile(5).over(Window.orderBy("id"))
    )
    assert all(actual == expected for actual, expected in tiles_df.collect())


def test_medians_are_exact(amounts, as_if_large):
    rows = amounts.filter("amount IS NOT NULL").collect()
    expected = {
        team: statistics.median(row.amount for row in rows if row.team == team)
        for _, team, _ in rows[::100]
    }
    assert dict(
        exact_median(amounts, "amount", ["team"], "id").collect()
    ) == expected | {"even": 2.5}


def test_lookup_broadcasts_only_tables_below_threshold(spark, amounts, configure):
    labels_df = create_local_dataframe(
        spark, [("hot", "x" * 600), (None, "y" * 600)], "team string, label string"
    )
    assert measure_table_bytes(labels_df) > 1200
    broadcast_join_df = lookup(amounts, LookupTable(labels_df, ["team"]))
    assert "SortMergeJoin" not in get_query_plan(broadcast_join_df)
    assert {
        row.team: row.label and row.label[0] for row in broadcast_join_df.collect()
    } == {
        "hot": "x",
        None: "y",
        **dict.fromkeys(["cold", "even", "void"]),
    }

    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert get_broadcast_threshold(spark) == 1024
    shuffle_join_df = lookup(
        amounts, LookupTable(labels_df, ["team"]), rows_per_salt=50
    )
    assert "SortMergeJoin" in get_query_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


@pytest.mark.parametrize(
    "value",
    ["binary(repeat('x', 8000))", "sequence(1L, 1000L)", "array(repeat('x', 8000))"],
)
def test_table_size_includes_binary_and_nested_values(spark, value):
    assert (
        8000
        < measure_table_bytes(spark.range(1).selectExpr(f"{value} AS value"))
        < 8100
    )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "id div 6400 AS key"
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "id + 1 AS value")
    joined_df = lookup(
        duplicates_df, LookupTable(lookup_df, ["key"]), rows_per_salt=100
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).sum("value").collect()
    ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) <= 6400 / 3


def test_grouping_levels_distinguish_null_group_from_total(amounts):
    levels = {"team": ["team"], "total": []}
    counts_df = aggregate_by_levels(amounts, levels, count("*").alias("count"))
    null_team_counts = {
        row.level: row["count"] for row in counts_df.filter("team IS NULL").collect()
    }
    assert null_team_counts == {
        "team": amounts.filter("team IS NULL").count(),
        "total": amounts.count(),
    }
    assert_same_rows(
        repartition_and_explode_levels(amounts, levels, "id")
        .groupBy("level", "team")
        .count(),
        counts_df,
    )


def test_total_row_is_added_for_empty_input(amounts):
    counts_df = aggregate_by_levels(
        amounts.limit(0), {"team": ["team"], "total": []}, count("*").alias("n")
    )
    assert_same_rows(
        ensure_total_row(counts_df, ["n"]), [{"level": "total", "team": None, "n": 0}]
    )


def test_fills_series_gaps_with_nulls(spark):
    series_df = create_local_dataframe(
        spark,
        [(None, 1, 5), ("a", 0, 6), ("a", 2, 7)],
        "name string, step int, value int",
    )
    filled = {
        (row.name, row.step): row.value
        for row in fill_missing_steps(series_df, ["name"], "step", 3).collect()
    }
    assert filled == {
        (None, 0): None,
        (None, 1): 5,
        (None, 2): None,
        ("a", 0): 6,
        ("a", 1): None,
        ("a", 2): 7,
    }


def test_latest_by_key_takes_all_columns_from_same_row(spark):
    old_date = date(2020, 1, 1)
    new_date = date(2021, 1, 1)
    versions = [
        (1, old_date, "a", "a"),
        (1, new_date, None, "a"),
        (1, new_date, "z", None),
        (2, old_date, "a", "a"),
        (2, new_date, None, None),
    ]
    df = create_local_dataframe(
        spark, versions, "id int, day date, name string, kind string"
    )
    latest_df = get_latest_by_key(df, ["id"], "day", ["name", "kind"])
    assert sorted(latest_df.collect()) == [
        (1, "z", None, new_date),
        (2, None, None, new_date),
    ]


def test_row_missing_two_parents_counts_as_one_orphan(spark):
    child_df = create_local_dataframe(
        spark, [(1, 1), (1, 9), (9, 9), (None, 1)], "a int, b int"
    )
    parent_tables = {
        f"{key}s": LookupTable(
            create_local_dataframe(spark, [(1,), (2,)], f"{key} int"), [key]
        )
        for key in "ab"
    }
    assert count_orphans(child_df, parent_tables) == {"as": 2, "bs": 2, "any": 3}


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in (30, 1, 2)]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))
