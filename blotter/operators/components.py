"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.compare import checksum
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Roots have no row of their own. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    Path lengths shrink geometrically, the edge count never grows, and the neighbours of a
    high-degree node are never collected in one task.
    """
    links_df = edges_df.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    previous_metrics = None
    while True:
        observation = Observation()
        links_df = materialize(
            links_df.distinct().observe(
                observation, checksum(links_df.columns).alias("sum")
            )
        )
        if observation.get == previous_metrics:
            return links_df
        previous_metrics = observation.get
        links_df = _small_star(_large_star(links_df))


def _with_smallest_neighbour(pairs_df: DataFrame) -> DataFrame:
    roots_df = pairs_df.groupBy("node").agg(
        F.least(F.min("neighbour"), F.col("node")).alias("root")
    )
    return lookup(pairs_df, roots_df, ["node"], "inner")


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    directed_df = links_df.toDF("node", "neighbour")
    pairs_df = directed_df.unionByName(links_df.toDF("neighbour", "node"))
    relinked_df = _with_smallest_neighbour(pairs_df).where(
        F.col("neighbour") > F.col("node")
    )
    return relinked_df.select(F.col("neighbour").alias("node"), "root")


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    pairs_df = _with_smallest_neighbour(links_df.toDF("node", "neighbour"))
    is_root = F.col("neighbour") == F.col("root")
    relinked_node = F.when(is_root, F.col("node")).otherwise(F.col("neighbour"))
    return pairs_df.select(relinked_node.alias("node"), "root")
