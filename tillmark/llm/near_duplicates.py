"""Group near-duplicate documents using MinHash LSH and connected components.

Exact duplicates are collapsed first, so each graph node is a distinct text. Buckets are never expanded into all pairs:

1. Each member is compared with its bucket's hub (a representative member), first by signature and then by full
   shingle set. This takes linear time and connects almost every cluster of near duplicates.
2. Buckets that still span multiple components are resolved exactly. A text can only match another component through
   shingles that also occur outside its own component, which prunes texts that only share boilerplate. The remaining
   texts are compared in tiles of bounded size, and each tile emits only the edges needed to connect its texts.

As a result, two similar texts that share any bucket end up in the same group, regardless of the bucket's size.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillmark.llm import ragged
from tillmark.llm.batches import computed, map_groups, map_slices
from tillmark.llm.components import connected_components
from tillmark.llm.groups import with_group_totals
from tillmark.llm.minhash import MinHashConfig
from tillmark.llm.texts import text_hash_key, text_of, unique_column_name
from tillmark.operators.joins import null_safe_join
from tillmark.operators.lineage import spill

# Target number of shingles per bucket block. Each text adds a fixed overhead, which also bounds the texts per block.
BLOCK_SHINGLES = 1 << 17
_SHINGLES_PER_TEXT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its group's minimum id) and `kept` (whether the ids match).

    Texts are linked if the Jaccard similarity of their shingle sets meets the threshold. A null or blank text has no
    shingles and forms a singleton group. Duplicate rows are all returned, with identical results. Null ids sort last,
    so `component_id` is null only if the group has no other id. Texts are not truncated; other columns are ignored.
    """
    return _with_group_leaders(
        docs, minhash, id_column, text_column, block_shingles
    ).select(
        col("row.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        expr("row.id <=> leader.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, with all columns. Duplicate rows are kept once."""
    key_column = unique_column_name(docs, "_row")
    labelled_df = _with_group_leaders(
        docs, minhash, id_column, text_column, BLOCK_SHINGLES
    )
    leaders_df = spill(
        labelled_df.filter("row = leader")
        .select(col("row").alias(key_column))
        .distinct()
    )
    # The join key types must match exactly, including nullability, or the join would shuffle the texts again.
    row_key = _build_row_key(id_column, text_column).cast(
        leaders_df.schema[key_column].dataType
    )
    deduplicated_df = docs.withColumn(key_column, row_key).dropDuplicates([key_column])
    return deduplicated_df.join(leaders_df, key_column, "left_semi").drop(key_column)


def _build_row_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts rows by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        text_hash_key(text_column).alias("key"),
    )


def _with_group_leaders(
    docs: DataFrame,
    minhash: MinHashConfig,
    id_column: str,
    text_column: str,
    block_shingles: int,
) -> DataFrame:
    """Return each `row` key with its shingle set `size` and its `leader`, the minimum row key in its group."""
    keyed_df = docs.select(
        _build_row_key(id_column, text_column).alias("row"),
        text_of(text_column).alias("text"),
    )
    sketch = computed(
        minhash.sketch, "size long, signature binary, buckets array<long>", col("text")
    )
    sketches_df = spill(keyed_df.select("row", "row.key", inline(array(sketch))))
    nodes_df = spill(
        sketches_df.filter("size > 0")
        .groupBy("key")
        .agg(
            F.min("row").alias("row"),
            *(first(name).alias(name) for name in ("size", "signature", "buckets")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members_df = _find_candidate_buckets(nodes_df)
    sets = _with_shingle_sets(
        keyed_df,
        nodes_df.join(members_df.select("node").distinct(), "node", "left_semi"),
        minhash,
    )
    hub_roots_df = connected_components(_find_hub_edges(members_df, sets, minhash))
    merged_roots_df = connected_components(
        _find_cross_component_edges(
            _with_component_roots(members_df, hub_roots_df),
            sets,
            minhash,
            block_shingles,
        )
    )
    groups_df = spill(
        _with_component_roots(
            _with_component_roots(nodes_df, hub_roots_df).selectExpr(
                "key", "row", "root AS node"
            ),
            merged_roots_df,
        ).drop("node")
    )
    leaders_df = with_group_totals(groups_df, "root", "min(row) AS leader").select(
        "key", "leader"
    )
    return sketches_df.join(leaders_df, "key", "left").selectExpr(
        "row", "size", "coalesce(leader, row) AS leader"
    )


def _with_component_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_candidate_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of each non-singleton bucket and its `hub`: the lowest-id member, often the original."""
    members_df = nodes_df.select("node", "row.id", explode("buckets").alias("bucket"))
    hub_expr = "coalesce(min_by(node, id), min(node)) AS hub"
    candidates_df = with_group_totals(
        members_df, "bucket", hub_expr, "count(*) AS members", having="members > 1"
    )
    return spill(candidates_df.select("bucket", "node", "hub"))


def _with_shingle_sets(
    keyed_df: DataFrame, candidates_df: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Add `shingles` for candidate texts only, since storing every set would take more space than the corpus."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = minhash.shingle_sets(texts)
        return ragged.to_lists(hashes.view(np.int64), offsets)

    texts_df = (
        keyed_df.select("row.key", "text")
        .dropDuplicates(["key"])
        .join(candidates_df, "key")
    )
    shingles = computed(compute_shingles, "array<long>", col("text"))
    return spill(
        texts_df.select(
            "node", "size", "signature", "buckets", shingles.alias("shingles")
        )
    )


def _find_hub_edges(
    members_df: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    def filter_similar_pairs(
        nodes: pa.Array, hubs: pa.Array, *columns: pa.Array
    ) -> tuple[pa.Array, pa.Array]:
        signatures, hub_signatures = map(minhash.unpack, columns[:2])
        node_sets, hub_sets = map(_split_shingle_sets, columns[2:])
        is_match = minhash.plausible(signatures, hub_signatures)
        for index in np.flatnonzero(is_match):
            node_set = node_sets[index]
            hub_set = hub_sets[index]
            is_match[index] = minhash.similar(
                _intersection_size(node_set, hub_set), len(node_set), len(hub_set)
            )
        return nodes.filter(is_match), hubs.filter(is_match)

    pairs_df = (
        members_df.filter("node != hub")
        .select("node", "hub")
        .distinct()
        .join(sets, "node")
    )
    joined_df = pairs_df.join(
        sets.selectExpr(
            "node AS hub", "signature AS hub_signature", "shingles AS hub_shingles"
        ),
        "hub",
    )
    comparison_df = joined_df.select(
        "node", "hub", "signature", "hub_signature", "shingles", "hub_shingles"
    )
    return map_slices(comparison_df, filter_similar_pairs, "node long, hub long")


def _split_shingle_sets(sets: pa.Array) -> list[np.ndarray]:
    values, offsets = ragged.from_lists(sets)
    return np.split(values, offsets[1:-1])


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _find_cross_component_edges(
    members_df: DataFrame, sets: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Find edges between components that share a bucket.

    Candidates are pruned by `shared`, the number of a text's shingles that also occur in another component. It is an
    upper bound on the text's overlap with any text outside its own component.
    """
    spans_components = "min(root) != max(root) AS spread"
    members_df = spill(
        with_group_totals(
            members_df, "bucket", spans_components, having="spread"
        ).select("bucket", "node", "root")
    )
    texts_df = sets.join(members_df.select("node", "root").distinct(), "node")
    shingles_df = texts_df.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    overlap_bounds_df = (
        with_group_totals(shingles_df, "shingle", spans_components, having="spread")
        .groupBy("node", "size")
        .count()
    )
    candidates_df = overlap_bounds_df.filter(
        minhash.similar(col("count"), col("size"), col("count"))
    )
    tiles = _assign_tiles(
        spill(
            members_df.join(candidates_df.withColumnRenamed("count", "shared"), "node")
        ),
        minhash,
        block_shingles,
    )
    return map_groups(
        tiles.join(sets, "node").select(
            "tile",
            "block",
            "root",
            "size",
            "shared",
            "signature",
            "buckets",
            "shingles",
        ),
        xxhash64("tile"),
        partial(_find_tile_edges, minhash),
        "node long, root long",
    )


def _assign_tiles(
    members_df: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Hash-partition each bucket's members into blocks and replicate them to one tile per block pair to compare.

    Members whose `shared` count is too low to match even the bucket's smallest text are dropped. The largest
    component is assigned the last blocks, which are not compared with each other, so a very large cluster with a few
    outliers takes linear time.
    """
    can_meet_threshold = minhash.similar(col("shared"), col("size"), col("smallest"))
    members_df = spill(
        with_group_totals(members_df, "bucket", "min(size) AS smallest").filter(
            can_meet_threshold
        )
    )
    weights_df = members_df.groupBy("bucket", "root").agg(
        F.sum(col("size") + _SHINGLES_PER_TEXT).alias("weight")
    )
    layouts_df = weights_df.groupBy("bucket").agg(
        expr("max(struct(weight, root)).root AS largest"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS outside"),
        expr(f"ceil(max(weight) / {block_shingles}) AS inside"),
    )
    block_expr = "if(root = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    tile_expr = "struct(bucket, least(block, other) AS low, greatest(block, other) AS high) AS tile"
    return (
        null_safe_join(
            members_df, layouts_df.filter("outside > 0"), ["bucket"], "inner"
        )
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, if(root = largest, outside, outside + inside) - 1))"
            ),
        )
        .selectExpr("node", "root", "shared", "block", tile_expr)
    )


def _find_tile_edges(
    minhash: MinHashConfig, offsets: np.ndarray, tiles: pa.Array, *columns: pa.Array
) -> tuple[list, list]:
    """Return component edges connecting each tile's similar texts. A pair is checked only in its first shared band."""
    *numeric_columns, signatures, buckets, shingles = columns
    tile_buckets, low_blocks, high_blocks, blocks, roots, sizes, shared_counts = (
        np.array(column) for column in (*tiles.flatten(), *numeric_columns)
    )
    signatures = minhash.unpack(signatures)
    buckets = ragged.from_lists(buckets)[0].reshape(-1, minhash.bands)
    sets = _split_shingle_sets(shingles)
    edges = []
    for start, end in pairwise(offsets):
        rows = np.arange(start, end)
        right_rows = rows[blocks[rows] == high_blocks[rows]]
        for row in rows[blocks[rows] == low_blocks[rows]]:
            candidates = right_rows[
                (roots[right_rows] != roots[row])
                & ((right_rows > row) | (low_blocks[row] != high_blocks[row]))
            ]
            candidates = candidates[
                minhash.similar(
                    np.minimum(shared_counts[candidates], shared_counts[row]),
                    sizes[candidates],
                    sizes[row],
                )
            ]
            candidates = candidates[
                buckets[row, (buckets[candidates] == buckets[row]).argmax(axis=1)]
                == tile_buckets[row]
            ]
            for candidate in candidates[
                minhash.plausible(signatures[candidates], signatures[row])
            ]:
                if roots[candidate] == roots[row]:
                    continue
                if minhash.similar(
                    _intersection_size(sets[row], sets[candidate]),
                    sizes[row],
                    sizes[candidate],
                ):
                    edges.append((roots[candidate], roots[row]))
                    roots[roots == roots[candidate]] = roots[row]
    return [edge[0] for edge in edges], [edge[1] for edge in edges]
