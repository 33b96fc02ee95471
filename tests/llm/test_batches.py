import numpy as np
from pyspark.sql.functions import col

from tests.comparison import get_query_plan
from tillmark.llm.batches import SLICE_BYTES, map_groups, with_computed_columns
from tillmark.llm.bloom import build_bloom_filter, might_contain
from tillmark.llm.groups import with_group_totals
from tillmark.llm.texts import text_of
from tillmark.operators.lineage import spill


def test_slice_size_is_bounded_and_filter_does_not_duplicate_udf(spark):
    df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text", "0 AS Bytes"
    )
    slice_sizes_df = with_computed_columns(
        df, lambda texts: ([texts.nbytes] * len(texts),), "bytes long", col("text")
    )
    filtered_df = slice_sizes_df.filter(col("bytes").between(1, SLICE_BYTES))
    assert filtered_df.columns == ["text", "bytes"] and filtered_df.count() == 300
    assert get_query_plan(filtered_df).count("ArrowEvalPython") == 1


def test_map_groups_does_not_split_groups_across_slices(spark):
    df = spark.range(2000).selectExpr("id % 20 AS number", "repeat('x', 9000) AS text")
    group_sizes_df = map_groups(
        df, col("number"), lambda offsets, *_: (np.diff(offsets),), "size long"
    )
    assert [row.size for row in group_sizes_df.collect()] == [100] * 20


def test_group_totals_spread_skewed_key_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    df = spill(
        spark.range(50_000, numPartitions=8).selectExpr(
            "if(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS x"
        )
    )
    hot_key_df = with_group_totals(
        df, "key", "count(*) AS members", having="members > 1"
    )
    result = hot_key_df.selectExpr(
        "x", "members", "spark_partition_id() AS task"
    ).toArrow()
    assert (
        result["members"].to_pylist() == [45_000] * 45_000
        and len(result["task"].unique()) > 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(-500, 500)).value
    assert might_contain(bloom_filter, np.arange(-500, 500)).all()
    assert might_contain(bloom_filter, np.arange(500, 100_000)).mean() < 0.005


def test_invalid_utf8_bytes_are_replaced(spark):
    # The input is deliberately invalid UTF-8.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(text_of("text")).first()[0]
        == "a�b"
    )
