"""Connected components by iterative graph contraction, using joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from barmill.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges_df`` (left, right) with a representative of its ``component``.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the
    edges. Self-loops are dropped, so converged components add no further work. Nodes are ordered
    by hash, so even a long chain shrinks by a roughly constant factor. Each iteration is
    materialized, and partial aggregation reduces high-degree nodes before the shuffle.
    """
    edges_df = materialize(edges_df, "links")
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges_df), "moves"))
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]), "links")

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "later"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    left_is_min = xxhash64("left") < xxhash64("right")
    min_node = when(left_is_min, col("left")).otherwise(col("right"))
    endpoints_df = edges_df.select(
        explode(array("left", "right")).alias("node"), min_node.alias("first")
    )
    return endpoints_df.groupBy("node").agg(
        min_by("first", xxhash64("first")).alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df.join(mapping_df.toDF("left", "a"), "left").join(
        mapping_df.toDF("right", "b"), "right"
    )
    canonical_df = relabelled_df.select(
        least("a", "b").alias("left"), greatest("a", "b").alias("right")
    )
    return canonical_df.filter(col("left") != col("right")).distinct()
