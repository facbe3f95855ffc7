"""Account community detection using the Louvain method (Blondel et al., 2008) with synchronous node updates."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from flowledger.functions.money import total
from flowledger.operators.joins import lookup, union_all
from flowledger.session import stage_to_parquet, stage_with_metric

log = logging.getLogger(__name__)


def build_payment_edges(routes: DataFrame) -> DataFrame:
    """Convert routes to weighted edges between `node` and `neighbour`, in both directions.

    Each payment contributes one plus its amount divided by the average amount, so frequency and value count
    equally. Weights are integers so that their sums, and therefore the communities, do not depend on row order.
    """
    avg_amount = routes.agg(
        F.sum("amount").cast("double") / F.sum("payment_count")
    ).scalar()
    weight = col("payment_count") + F.round(
        col("amount").cast("double") / avg_amount
    ).cast("long")
    edges = routes.select(
        col("payer").alias("node"),
        col("payee").alias("neighbour"),
        weight.alias("weight"),
    )
    return edges.union(edges.select("neighbour", "node", "weight"))


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign a `community` to each `node` in a symmetric, weighted edge list.

    At each level, nodes move to the neighbouring community with the largest modularity gain, and the
    communities are then aggregated into the nodes of a smaller graph. Iterations and levels both stop when
    the gain falls below `tolerance`. Modularity discounts edges to hub nodes, so a biller's customers are
    not merged into a single community.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    edges, nodes, total_weight = _init_graph(edges)
    members = nodes.select("node", "community")
    while total_weight:
        best_assignment, modularities = settle(edges, nodes, total_weight, tolerance)
        log.info(
            "%d sweeps brought the modularity to %.4f",
            len(modularities),
            max(modularities),
        )
        label_mapping = best_assignment.select(
            col("node").alias("old"), col("community").alias("new")
        )
        members = _relabel(members, label_mapping, "community")
        if max(modularities) - modularities[0] < tolerance:
            break
        edges, nodes, _ = _init_graph(
            _relabel(_relabel(edges, label_mapping, "node"), label_mapping, "neighbour")
        )
    return members


def settle(
    edges: DataFrame, nodes: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, list[float]]:
    """Run local moves until one iteration in each direction improves modularity by less than `tolerance`.

    Returns the best community assignment, since synchronous moves can reduce modularity, and the
    modularity at each iteration.
    """
    assignments, modularities = [], []
    for iteration in count():
        assignments.append(nodes)
        nodes, modularity = stage_with_metric(
            _run_local_moves(edges, nodes, total_weight, iteration % 2 == 0),
            F.sum("modularity"),
        )
        nodes = nodes.drop("modularity")
        modularities.append(round(modularity, 10))
        if iteration >= 2 and max(modularities) - max(modularities[:-2]) < tolerance:
            return assignments[modularities.index(max(modularities))], modularities


def describe_communities(members: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each account with its community's ID (the smallest account number), size and payment totals.

    `paid_amount` is the total paid by members, including to other banks, `kept_amount` is the total paid
    within the community, and `kept_share` is `kept_amount` divided by `paid_amount`.
    """
    members = stage_to_parquet(members)
    payees = members.select("node", col("community").alias("payee_community"))
    member_routes = lookup(
        lookup(routes, _hint_shuffle_join(members), {"node": "payer"}, "inner"),
        _hint_shuffle_join(payees),
        {"node": "payee"},
    )
    internal_amount = when(col("payee_community") == col("community"), col("amount"))
    communities = (
        union_all([members, member_routes])
        .groupBy("community")
        .agg(
            F.min("node").alias("community_id"),
            F.count("node").alias("account_count"),
            total("amount").alias("paid_amount"),
            total(internal_amount).alias("kept_amount"),
            try_divide(
                total(internal_amount).cast("double"), total("amount").cast("double")
            ).alias("kept_share"),
        )
    )
    accounts = members.withColumnRenamed("node", "account_number")
    return lookup(
        accounts, _hint_shuffle_join(communities), ["community"], "inner"
    ).drop("community")


def _init_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Merge parallel edges and assign each node to a singleton community.

    Returns the edges, the nodes with their `strength` and self-loop weight (`inner`), and the total strength.
    """
    edges = stage_to_parquet(
        edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )
    self_loop_weight = when(col("node") == col("neighbour"), col("weight")).otherwise(0)
    nodes, total_weight = stage_with_metric(
        edges.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.sum(self_loop_weight).alias("inner")
        ),
        F.sum("strength"),
    )
    return edges, nodes.withColumn("community", col("node")), total_weight


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the graph.

    A broadcast join would collect it on the driver in every iteration.
    """
    return df.hint("merge")


def _relabel(df: DataFrame, label_mapping: DataFrame, column: str) -> DataFrame:
    return (
        lookup(df, _hint_shuffle_join(label_mapping), {"old": column}, "inner")
        .withColumn(column, col("new"))
        .drop("new")
    )


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int, to_heavier: bool
) -> DataFrame:
    """Move each node to its best community and return its `modularity` contribution before the move.

    Moves go only to heavier or only to lighter communities, to prevent two nodes from swapping communities.
    """
    community_weights = nodes.groupBy("community").agg(F.sum("strength").alias("mass"))
    neighbours = lookup(
        nodes, _hint_shuffle_join(community_weights), ["community"], "inner"
    ).select("node", col("community").alias("option"), "mass")
    # Add a zero-weight self-loop so that each node's current community is always a candidate.
    self_loops = nodes.select(
        "node", col("node").alias("neighbour"), lit(0).alias("weight")
    )
    candidate_edges = union_all(
        [edges.filter(col("node") != col("neighbour")), self_loops]
    )
    candidates = (
        lookup(
            candidate_edges,
            _hint_shuffle_join(neighbours),
            {"node": "neighbour"},
            "inner",
        )
        .groupBy("node", "option", "mass")
        .agg(F.sum("weight").alias("pull"))
    )

    is_current = col("option") == col("community")
    weight_excluding_node = col("mass") - when(is_current, col("strength")).otherwise(0)
    gain = col("pull") - col("strength") * (weight_excluding_node / total_weight)
    candidate = struct("mass", "option")
    node_modularity = (
        col("pull") + col("inner") - col("strength") * (col("mass") / total_weight)
    ) / total_weight
    best_candidates = (
        lookup(candidates, _hint_shuffle_join(nodes), ["node"], "inner")
        .groupBy("node", "strength", "inner")
        .agg(
            max_by(candidate, struct(gain, is_current, candidate)).alias("best"),
            F.max(when(is_current, candidate)).alias("own"),
            F.max(when(is_current, node_modularity)).alias("modularity"),
        )
    )
    selected = greatest("best", "own") if to_heavier else least("best", "own")
    return best_candidates.select(
        "node", "strength", "inner", selected["option"].alias("community"), "modularity"
    )
