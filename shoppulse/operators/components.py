"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows with the logarithm of a component's size rather than
with its diameter.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.joins import with_group_totals
from shoppulse.storage import OwnedBatchFolder, truncate_lineage, new_scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node in it.

    Nodes that have only self-loops are excluded.
    """
    spark = edges.sparkSession
    iterations = itertools.count()
    scratch_path = new_scratch_path(spark)
    folder = OwnedBatchFolder(spark, scratch_path, next(iterations))
    current_edges = _normalize_edges(
        edges, F.greatest(*edges.columns), F.least(*edges.columns)
    )
    current_edges = truncate_lineage(current_edges, folder.path)
    while not _is_star_forest(current_edges):
        previous_folder = folder
        folder = OwnedBatchFolder(spark, scratch_path, next(iterations))
        current_edges = truncate_lineage(
            _small_star(_large_star(current_edges)), folder.path
        )
        previous_folder.remove()
    roots_df = current_edges.select(F.col("low").alias("high"), "low").distinct()
    return current_edges.unionByName(roots_df).toDF("node", "component")


def _normalize_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return (
        df.select(high.alias("high"), low.alias("low")).filter("high != low").distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.array("high", "low")
    pairs = F.arrays_zip(
        endpoints.alias("node"), F.reverse(endpoints).alias("neighbour")
    )
    return edges.select(F.inline(pairs))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least("node", "neighbour")
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", F.min, least=min_node
    )
    return _normalize_edges(
        neighbours_df.filter("neighbour > node"), F.col("neighbour"), F.col("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_totals(edges, "high", "low", F.min, least=F.col("low"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalize_edges(neighbours_df, source_node, F.col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped = _symmetrize_edges(edges).groupBy("node")
    degrees_df = grouped.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees_df.filter("degree > 1 AND least < node").isEmpty()
