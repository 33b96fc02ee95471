"""Test the large-data query plans on small inputs: same results, with less data shuffled and materialized."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from tests.comparison import assert_same_rows, expected, get_query_plan
from tests.samples import make_return_record, order, write_staging
from tillmark.analysis import customers
from tillmark.operators import blocks, joins
from tillmark.operators.checks import aggregate_by_key_range, count_orphans, excess_rows
from tillmark.operators.frames import create_local_dataframe
from tillmark.operators.joins import (
    HotKeys,
    LookupTable,
    aggregate_per_key,
    lookup,
    lookup_in_blocks,
)
from tillmark.plans import gates, parity, stages
from tillmark.reporting import precomputed
from tillmark.reporting.evaluation import evaluate
from tillmark.session import setting, get_conf_bytes
from tillmark.sources.staging import ORDERS, read_staged
from tillmark.sources.warehouse import Warehouse
from tillmark.star.cleaning import classify_and_number_orders
from tillmark.star.model import open_model
from tillmark.streaming import jobs


@pytest.fixture
def as_if_many(spark, awkward, as_if_large, monkeypatch) -> None:
    monkeypatch.setattr(
        blocks, "ROWS_PER_TASK", read_staged(spark, awkward, ORDERS).count() // 3
    )


def get_shuffle_exchanges(rows) -> list[str]:
    return [line for line in get_query_plan(rows).splitlines() if " Exchange " in line]


def test_numbers_scattered_and_duplicate_rows_without_checkpoint(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 500)
    rng = random.Random(5)
    rows = [
        order(
            order_date=f"{rng.randint(1, 12)}/{rng.randint(1, 31)}/2020",
            order_id=f"O-{n}",
        )
        for n in range(3000)
    ]
    rows = (
        sorted(rows[:2900], key=lambda row: row["order_date"])
        + [order()] * 3000
        + rows[2900:]
    )
    configure("spark.sql.files.maxPartitionBytes", "4k")
    classified_df = classify_and_number_orders(
        read_staged(spark, write_staging(tmp_path, rows), ORDERS), after=7
    )
    assert "ExistingRDD" not in get_query_plan(classified_df)
    result_rows = classified_df.select(
        "order_line_key", "typed_order_date", "order_id", spark_partition_id()
    ).collect()
    keyed_rows = sorted(row for row in result_rows if row.typed_order_date)
    assert len(result_rows) == len(rows)
    assert [row.order_line_key for row in keyed_rows] == list(
        range(8, 8 + len(keyed_rows))
    )
    assert [row[1:3] for row in keyed_rows] == sorted(row[1:3] for row in keyed_rows)
    assert len({row[3] for row in keyed_rows if row.order_id == "O-1"}) >= 4


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    first = setting(spark, conf_key, "1m")
    second = setting(spark, conf_key, "1m")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1m"
    assert spark.conf.get(conf_key) == original_value


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_write_uses_zstd_and_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    written_df = Warehouse(spark).write(
        "numbers", spark.range(100).repartition(3), "Some numbers."
    )
    assert list_shuffle_files(spark) <= files_before
    assert {file.split(".")[-2] for file in written_df.inputFiles()} == {"zstd"}


def test_only_non_hot_keys_are_repartitioned_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    df = spark.range(1000).selectExpr(
        "CASE WHEN id < 300 THEN -1 WHEN id >= 500 THEN id div 2 END AS key"
    )
    subset_sizes = []
    counts_df = aggregate_per_key(
        df,
        "key",
        lambda subset_df: subset_sizes.append(subset_df.count())
        or subset_df.groupBy("key").count(),
        HotKeys(df, 50),
    )
    assert subset_sizes == [500, 500]
    assert_same_rows(counts_df, df.groupBy("key").count())


def test_lookup_in_blocks_matches_regular_lookup_for_null_and_missing_keys(
    spark, as_if_large
):
    df = spark.range(300).selectExpr("id", "nullif(id % 7, 0) AS key")
    labels = LookupTable(
        create_local_dataframe(
            spark, [(None, "none"), (1, "one"), (9, "nine")], "key long, label string"
        ),
        ["key"],
    )
    stored_blocks = blocks.store_blocks(
        df.withColumn(blocks.BLOCK_COLUMN, expr("id div 60")), 5
    )
    with blocks.joining_in_blocks(spark):
        labelled_df = lookup_in_blocks(stored_blocks, labels)
        assert_same_rows(labelled_df, lookup(df, labels))
        partition_stats_df = labelled_df.groupBy(spark_partition_id()).agg(
            expr("max(id) - min(id)"), count("label")
        )
        assert [id_range for _, id_range, _ in partition_stats_df.collect()] == [59] * 5


def test_count_orphans_skips_join_when_all_keys_match(spark, monkeypatch):
    monkeypatch.setattr(
        "tillmark.operators.checks.lookup",
        lambda *arguments: pytest.fail("the rows were joined"),
    )
    df = spark.range(100).selectExpr("id % 3 AS id")
    assert count_orphans(df, {"places": LookupTable(spark.range(3), ["id"])}) == {
        "places": 0,
        "any": 0,
    }


def test_key_range_aggregation_counts_duplicate_keys_exactly(spark):
    keys = [*range(-130, 130), -64, -1, 0, 63, 63, 64, 2**40, 2**40, None, None, None]
    df = create_local_dataframe(spark, [(key,) for key in keys], "key bigint")
    key_ranges_df = aggregate_by_key_range(df, "key")
    assert (
        key_ranges_df.agg(F.sum("excess")).first()[0]
        == df.agg(excess_rows(["key"])).first()[0]
        == 9
    )
    assert key_ranges_df.count() == 8


def test_cube_reuses_enriched_lines_without_salted_shuffles(spark, awkward, as_if_many):
    cube_df = precomputed.measure_cube(spark, awkward)
    assert not [
        exchange for exchange in get_shuffle_exchanges(cube_df) if "_salt" in exchange
    ]
    assert_same_rows(cube_df, expected(awkward, "measure_cube"))


def test_lines_materialized_for_reuse_support_return_flag(spark, awkward, as_if_many):
    model = open_model(spark, awkward)
    attributes = ("year", "category", "customer_name_masked", "is_returned")
    materialized_model = model.for_reuse(
        "category", "sub_category", "customer_name_masked"
    )
    assert_same_rows(
        *(
            variant.lines(*attributes).select("order_id", "sales", *attributes)
            for variant in (materialized_model, model)
        )
    )


def test_lines_within_all_caps_are_filtered_before_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "deliver", lambda lines, *arguments: lines)
    staging = write_staging(
        tmp_path,
        [order(order_id=rate, discount=rate) for rate in ("0.1", "0.2", "0.25", "0.5")],
    )
    caps_df = spark.sql(
        "VALUES ('P-1', 'Tables', 0.4), ('P-2', 'Pens', 0.2) t(product_id, sub_category, breakeven_cap)"
    )
    joined_df = jobs.start_cap_breaches(
        read_staged(spark, staging, ORDERS), caps_df, str(tmp_path / "out")
    )
    assert sorted(row.order_id for row in joined_df.collect()) == ["0.25", "0.5"]


def test_control_values_avoid_shuffle_joins_on_lines(
    spark, awkward, tmp_path, as_if_many, monkeypatch
):
    monkeypatch.setattr(
        "tillmark.star.model.lookup",
        lambda df, *tables, **_: pytest.fail() if tables else df,
    )
    controls_df = parity.measure_gate_values(spark, awkward, str(tmp_path))
    assert_same_rows(controls_df, expected(awkward, "measure_gate_values"))
    check_results = (
        Warehouse(spark, str(tmp_path)).read(parity.MEASURE_PARITY).collect()
    )
    assert len(check_results) == 32
    assert {row.verdict for row in check_results if "target" not in row.check_name} == {
        "PASS"
    }


def test_reconciliation_gate_builds_star_schema_without_copying_clean_lines(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(
        stages,
        "store_blocks",
        lambda *arguments: pytest.fail("the clean lines were copied"),
    )
    staging = write_staging(
        tmp_path,
        [order(order_id=f"O-{i % 5}") for i in range(20)],
        [make_return_record("O-1")],
    )
    assert {
        row.verdict for row in gates.reconciliation_gate(spark, staging).collect()
    } == {"PASS", "INFO"}


def test_as_blocks_requires_unfiltered_and_unmodified_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    written_df = warehouse.write_in_blocks(
        "numbers", spark.range(90), "Some numbers.", expr("id div 30"), 3
    )
    assert written_df.columns == ["id"]
    bucket_counts_df = (
        warehouse.as_blocks("numbers", written_df)
        .rows.groupBy(blocks.BUCKET_COLUMN)
        .count()
    )
    assert not get_shuffle_exchanges(bucket_counts_df)
    assert [row["count"] for row in bucket_counts_df.collect()] == [30] * 3
    assert warehouse.as_blocks("numbers", written_df.filter("id > 5")) is None
    warehouse.append("numbers", spark.range(5), "Some numbers.")
    assert warehouse.as_blocks("numbers", warehouse.read("numbers")) is None
    assert warehouse.read("numbers").count() == 95


def stop_with_split_size(rows, *arguments):
    raise InterruptedError(
        get_conf_bytes(rows.sparkSession, "spark.sql.files.maxPartitionBytes")
    )


@pytest.fixture
def pinned_in(spark, tmp_path, as_if_large, monkeypatch):
    """Return a function that runs a job on 20 tasks' worth of rows and reports shuffle partitions per pinned table."""
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 2)
    rows = [order(order_id=f"O-{i}", product_id=f"P-{i % 10}") for i in range(40)]
    staging = write_staging(
        tmp_path, rows, [make_return_record(f"O-{i % 20}") for i in range(40)]
    )
    partition_counts = {}
    original_pin = joins.pin
    conf_key = "spark.sql.shuffle.partitions"

    def spy_pin(df):
        partition_counts[tuple(df.columns)] = int(spark.conf.get(conf_key))
        return original_pin(df)

    def run_job(job):
        original_value = spark.conf.get(conf_key)
        job(spark, staging)
        assert spark.conf.get(conf_key) == original_value
        return partition_counts

    monkeypatch.setattr(joins, "pin", spy_pin)
    return run_job


def test_hot_order_detection_scales_partitions_with_row_count(pinned_in):
    assert (
        pinned_in(precomputed.report_margin_recovery_page)["order_id", "_salts"] >= 20
    )


def test_product_caps_limit_input_split_size_for_sorting(spark, awkward, monkeypatch):
    monkeypatch.setattr(jobs, "pin", stop_with_split_size)
    with pytest.raises(InterruptedError) as exc_info:
        jobs.get_product_caps(spark, awkward)
    assert exc_info.value.args[0] <= 8 * 1024**2


def test_control_value_aggregation_scales_partitions_with_row_count(
    spark, pinned_in, monkeypatch
):
    def stop_with_partition_count(model):
        raise InterruptedError(int(spark.conf.get("spark.sql.shuffle.partitions")))

    monkeypatch.setattr(parity, "_control_values", stop_with_partition_count)
    with pytest.raises(InterruptedError) as exc_info:
        pinned_in(parity.measure_parity_gate)
    assert exc_info.value.args[0] >= 20


def test_distinct_count_counts_hot_keys_once_and_ignores_nulls(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 100)
    key_expr = "CASE WHEN id < 300 THEN -1 WHEN id >= 500 THEN id div 4 END AS key"
    df = spark.range(0, 1000, 1, 10).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", key_expr
    )
    expected_df = df.groupBy("kind").agg(
        F.sum("id").alias("id"), count_distinct("key").alias("distinct")
    )
    assert_same_rows(
        joins.sum_and_count_distinct(df, ["kind"], ["id"], "key", HotKeys(df, 50)),
        expected_df,
    )


def repartitions_by_customer(df) -> bool:
    return any(
        "customer_key" in exchange and "_share" in exchange and "BY_NUM" in exchange
        for exchange in get_shuffle_exchanges(df)
    )


def test_segment_customer_count_scales_partitions_with_row_count(
    spark, awkward, as_if_many
):
    assert repartitions_by_customer(customers.segment_activity(spark, awkward))
