"""Test the graph jobs on graphs with known results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flowledger.graph import jobs
from flowledger.graph.communities import _run_local_moves, settle
from flowledger.graph.components import connected_components
from flowledger.graph.sql import PAYMENTS_CTE
from tests.comparing import run_sql
from tests.tables import leg, collect_rows, write_ledgers


@pytest.fixture
def bank(tmp_path):
    """Return a factory that writes ledgers from legs, treating every account except `outside` as internal."""

    def build(*legs: dict) -> str:
        account_numbers = {
            row[column]
            for row in legs
            for column in ("account_number", "transfer_destination_account_number")
        }
        accounts = [
            {"account_number": account_number}
            for account_number in account_numbers - {None, "outside"}
        ]
        return write_ledgers(tmp_path, deposit_legs=legs, deposit_accounts=accounts * 2)

    return build


def test_long_chain_in_random_order_forms_one_component(spark):
    chain = Random(1).sample(range(-100, 200), 300)
    edges = [*pairwise(chain), (500, 501), (501, 500), (600, 600), (700, None)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_rows(components_df) == [(node, -100) for node in sorted(chain)] + [
        (500, 500),
        (501, 500),
    ]


def test_pagerank_matches_dense_power_iteration(spark, bank):
    legs = [
        leg("A", -1, to="B"),
        leg("A", -1, to="B"),
        leg("A", -6, to="C"),
        leg("B", -3, to="A"),
        leg("", -2, to="A"),
    ]
    ignored_legs = [
        leg("A", -9, to="A"),
        leg("A", -9, to="outside"),
        leg("B", 9, to="C"),
        leg("B", None, to="C"),
    ]
    transition_matrix = np.array(
        [[0, 1, 0, 0], [0, 0, 0.25, 0.75], [0, 1, 0, 0], [0.25] * 4]
    )
    scores = np.full(4, 0.25)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ transition_matrix
    actual = dict(
        collect_rows(
            jobs.account_flow_rank(spark, bank(*legs, *ignored_legs), iterations=7)
        )
    )
    assert actual == pytest.approx(dict(zip(["", "A", "B", "C"], scores)), rel=1e-12)


def test_tracing_follows_only_strictly_later_payments_within_max_delay(spark, bank):
    source_dir = bank(
        leg("A", -50_000, "2024-03-01", to="B"),
        leg("B", -5_000, "2024-03-01", to="same moment"),
        leg("B", -4_999, "2024-03-02", to="too small"),
        leg("B", -5_000, "2024-03-04T00:00:00.000001", to="too late"),
        leg("B", -5_000, "2024-03-04", to="C"),
        leg("C", -5_000, "2024-03-05", to="A"),
        leg("C", -90_000, None, to="undated"),
    )
    assert collect_rows(
        jobs.large_payment_tracing(spark, source_dir), "account_number", "hops"
    ) == [
        ("A", 3),
        ("B", 1),
        ("C", 2),
    ]


def test_cliques_sharing_a_biller_remain_separate_communities(spark, bank):
    cliques = [[f"{prefix}{member}" for member in range(5)] for prefix in "abcd"]
    legs = [
        leg(payer, -10, to=payee)
        for clique in cliques
        for payer, payee in permutations(clique, 2)
    ]
    legs += [
        leg(payer, -10, to=payee)
        for clique in cliques
        for payer in clique
        for payee in ("utility", "outside")
    ]
    edge_case_legs = [
        leg("a0", None, to="b0"),
        leg(None, -10, to="b0"),
        leg("a0", -10, to="a0"),
        leg("a0", 10, to="b0"),
    ]
    rows_by_account = {
        row.account_number: row
        for row in jobs.payment_communities(
            spark, bank(*legs, *edge_case_legs)
        ).collect()
    }

    assert [
        {rows_by_account[member].community_id for member in clique}
        for clique in cliques
    ] == [{clique[0]} for clique in cliques]
    other_community_row = next(
        row
        for row in rows_by_account.values()
        if row.community_id != rows_by_account["utility"].community_id
    )
    assert other_community_row[2:] == (
        5,
        Decimal(300),
        Decimal(200),
        pytest.approx(2 / 3),
    )


def test_local_moves_continue_until_modularity_gain_is_below_tolerance(spark):
    rng = Random(3)
    pairs = {
        (a, b)
        for a in range(90)
        for b in range(a)
        if rng.random() < (0.35 if a % 3 == b % 3 else 0.02)
    }
    edges = [(*endpoints, 1) for pair in pairs for endpoints in permutations(pair)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "neighbour", "weight"])
    )
    nodes_df = (
        edges_df.groupBy("node")
        .count()
        .selectExpr("node", "count AS strength", "0 AS inner", "node AS community")
    )
    converged_df, modularities = settle(edges_df, nodes_df, len(edges), tolerance=0.001)

    membership = dict(collect_rows(converged_df, "node", "community"))
    internal_fraction = sum(membership[a] == membership[b] for a, b in pairs) / len(
        pairs
    )
    expected_fraction = sum(
        (degree / len(edges)) ** 2
        for degree in Counter(membership[node] for node, _, _ in edges).values()
    )
    assert max(modularities) == pytest.approx(internal_fraction - expected_fraction)
    assert (
        max(modularities[:4]) + 0.01
        < max(modularities)
        < max(modularities[:-2]) + 0.001
    )


def test_sample_communities_have_high_weighted_modularity(spark, sample_dir):
    membership = dict(
        collect_rows(
            jobs.payment_communities(spark, sample_dir),
            "account_number",
            "community_id",
        )
    )
    payments = run_sql(
        f"WITH {PAYMENTS_CTE} SELECT payer, payee, amount::DOUBLE AS amount FROM payments",
        sample_dir,
    ).to_pylist()
    assert set(membership) == {
        payment[endpoint] for payment in payments for endpoint in ("payer", "payee")
    }

    total_weight = sum(payment["amount"] for payment in payments)
    internal_weight = 0
    strength = Counter()
    for payer, payee, amount in (payment.values() for payment in payments):
        internal_weight += amount * (membership[payer] == membership[payee])
        strength[membership[payer]] += amount
        strength[membership[payee]] += amount
    assert (
        internal_weight / total_weight
        - sum((value / 2 / total_weight) ** 2 for value in strength.values())
        > 0.6
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.ownership_groups,
        jobs.account_flow_rank,
        jobs.large_payment_tracing,
        jobs.payment_communities,
    ],
)
def test_empty_graph_returns_no_rows(spark, bank, job):
    assert job(spark, bank()).isEmpty()


def test_local_moves_do_not_broadcast(spark):
    edges_df = spark.range(10).selectExpr(
        "id AS node", "id ^ 1 AS neighbour", "1L AS weight"
    )
    nodes_df = spark.range(10).selectExpr(
        "id AS node", "1L AS strength", "0L AS inner", "id AS community"
    )
    moved_df = _run_local_moves(edges_df, nodes_df, 10, to_heavier=True)
    assert sorted((row.node, row.community) for row in moved_df.collect()) == [
        (node, node | 1) for node in range(10)
    ]
    assert "Broadcast" not in moved_df._jdf.queryExecution().executedPlan().toString()
