"""PageRank of accounts, weighted by payment amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, try_divide, when

from flowledger.operators.joins import lookup, union_all
from flowledger.session import stage_to_parquet

# Number of iterations between checkpoints. They run as one query and reuse a single shuffle of the edges.
ITERATIONS_PER_QUERY = 5


def compute_flow_rank(routes: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each payer and payee, running a fixed number of iterations from uniform scores.

    A score is the account's incoming contributions plus a uniform base score, made up of the teleport share
    of every score and the full score of dangling nodes. The base is modelled as a virtual node with a null
    account number, so each iteration is one join and one sum, with no global aggregate to wait for.
    """
    routes = stage_to_parquet(
        routes.select("payer", "payee", col("amount").cast("double"))
    )
    accounts = stage_to_parquet(
        union_all(
            [
                routes.selectExpr("payer AS account_number", "amount"),
                routes.selectExpr("payee AS account_number"),
            ]
        )
        .groupBy("account_number")
        .agg(F.sum("amount").alias("paid"))
    )
    initial_base = accounts.agg(
        lit(None).cast("string").alias("account_number"),
        try_divide(lit(1.0), count("*")).alias("part"),
    )
    transitions = stage_to_parquet(
        _build_transition_weights(routes, accounts, initial_base, damping)
    )

    partial_scores = initial_base
    for iteration in range(1, iterations + 1):
        partial_scores = (
            lookup(
                transitions,
                partial_scores,
                {"account_number": "payer"},
                "inner",
                nulls_match=True,
            )
            .groupBy(col("payee").alias("account_number"))
            .agg(F.sum(col("share") * col("part")).alias("part"))
        )
        if iteration % ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            partial_scores = stage_to_parquet(partial_scores)
    base_score = partial_scores.filter(isnull("account_number")).select("part").scalar()
    return lookup(accounts, partial_scores, ["account_number"]).select(
        "account_number", (coalesce("part", lit(0.0)) + base_score).alias("score")
    )


def _build_transition_weights(
    routes: DataFrame, accounts: DataFrame, initial_base: DataFrame, damping: float
) -> DataFrame:
    """Return the `share` of each node's partial score that propagates along each edge in one iteration."""
    edges_to_payees = lookup(
        routes, accounts, {"account_number": "payer"}, "inner"
    ).select("payer", "payee", (damping * col("amount") / col("paid")).alias("share"))
    teleport_share = (
        when(isnull("paid"), 1.0).otherwise(1 - damping)
        * initial_base.select("part").scalar()
    )
    edges_to_base = accounts.select(
        col("account_number").alias("payer"), teleport_share.alias("share")
    )
    edges_from_accounts = union_all([edges_to_payees, edges_to_base])
    # The base is part of every account's score, so its outgoing weights are the sum of all accounts' weights.
    edges_from_base = edges_from_accounts.groupBy("payee").agg(
        F.sum("share").alias("share")
    )
    return union_all([edges_from_accounts, edges_from_base])
