"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillmark.llm.groups import with_group_totals
from tillmark.operators.lineage import spill


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots themselves have no output row.

    `input_edges_df` has two node columns. Edge direction, duplicates, self-loops and null endpoints are ignored.
    The number of iterations is logarithmic in practice, and each is materialized to shared storage.
    """
    edges_df = spill(_canonicalize_edges(input_edges_df.toDF("node", "other")))
    while not _is_star_forest(edges_df):
        edges_df = spill(_canonicalize_edges(_small_star(_large_star(edges_df))))
    return edges_df.toDF("node", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    oriented_df = edges_df.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return oriented_df.distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees_df.filter("least < node AND degree > 1").count() == 0


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as `least`, without shuffling all edges of a high-degree node to one task."""
    return with_group_totals(edges_df, "node", "min(other) AS least")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(node, least) AS other"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges_df).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
