"""Connected components of a graph of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from flowledger.operators.joins import lookup
from flowledger.session import stage_to_parquet, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star around its smallest node. The number of edges
    never grows, a path of n nodes takes about log n iterations, and adjacency lists are never collected.
    """
    src_col, dst_col = edges.columns
    edges = stage_to_parquet(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while True:
        nodes, unconverged_count = stage_with_count(
            _summarise_neighbourhoods(edges),
            (col("least") < col("node")) & (col("degree") > 1),
        )
        if not unconverged_count:
            return nodes.select("node", col("least").alias("component"))
        edges = stage_to_parquet(_small_star(_large_star(edges, nodes)))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's `degree` and the minimum ID among itself and its neighbours (`least`)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup(edges, nodes, {"node": "low"}, "inner").select(
        "high", col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, min_neighbours, ["high"], "inner")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )
