"""Tests for quality rule counts and for boosted tree accuracy, monotonic constraints and vectorized scoring."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from flowledger.llm.boosted_trees import BoostingParams, TreeEnsemble
from flowledger.llm.fitting import sigmoid
from flowledger.llm.quality_rules import REPORTED_COUNTS, QualityRules
from tests.llm.texts import (
    make_documents_df,
    junk,
    labels,
    make_edge_case_documents,
    generate_prose,
)
from tests.tables import sort_rows, collect_rows


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
        not base_failed,
    )


def apply_rules(docs_df, rules: QualityRules):
    return docs_df.select("doc_id", rules.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def test_only_base_rules_apply_without_labels(spark):
    words = [str(i) for i in range(75)]
    boundary_cases = [
        words[:49],
        words[:50],
        words + words[:25],
        words[:74] + words[:25],
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(map(" ".join, boundary_cases), 50),
        *enumerate(map(junk, range(4)), 60),
    ]
    docs_df = make_documents_df(spark, rows)
    rules = QualityRules.fit(docs_df, labels(spark, "quality", []))
    actual = collect_rows(
        apply_rules(docs_df, rules), "doc_id", *REPORTED_COUNTS, "base_failed", "kept"
    )
    assert actual == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert [row[-1] for row in actual if row[0] in range(50, 54)] == [
        False,
        True,
        True,
        False,
    ]
    assert apply_rules(make_documents_df(spark, []), rules).isEmpty()
    assert collect_rows(
        apply_rules(make_documents_df(spark, [(1, None)]), rules), "n_words", "kept"
    ) == [(0, False)]


def test_trees_reject_held_out_low_quality_documents_that_pass_base_rules(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_prose(doc_id) if doc_id % 5 else junk(doc_id))
            for doc_id in range(300)
        ],
    )
    rules = QualityRules.fit(
        docs_df,
        labels(
            spark, "quality", [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
        ),
    )
    held_out = collect_rows(
        apply_rules(docs_df.filter("doc_id >= 200"), rules),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert all(is_kept == (doc_id % 5 > 0) for doc_id, _, is_kept in held_out)
    assert (
        sum(not base_failed and not is_kept for _, base_failed, is_kept in held_out)
        >= 10
    )


@pytest.fixture(scope="module")
def wavy() -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels whose log-odds trend up with feature 0 and down with feature 1, non-monotonically."""
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, (3_000, 3))
    log_odds = (
        features[:, 0]
        + 2 * np.sin(3 * features[:, 0])
        - features[:, 1] * (1 + features[:, 2])
    )
    return features, (rng.uniform(size=len(features)) < sigmoid(log_odds)).astype(int)


@pytest.mark.parametrize("trends", [(1, -1, 0), (0, 0, 0)])
def test_monotonic_constraints_hold_only_when_specified(wavy, trends):
    features, targets = wavy
    ensemble = TreeEnsemble.fit(
        features[:2_000],
        targets[:2_000],
        np.array(trends),
        BoostingParams(trees=30, depth=4),
    )
    assert (
        (ensemble.probability(features[2_000:]) > 0.5) == targets[2_000:]
    ).mean() > 0.78
    for delta in ([0.3, 0, 0], [0, -0.3, 0]):
        assert (
            ensemble.probability(features + delta)
            >= ensemble.probability(features) - 1e-12
        ).all() == any(trends)


def test_vectorized_scoring_matches_recursive_tree_traversal(wavy):
    ensemble = TreeEnsemble.fit(*wavy, np.zeros(3, int), BoostingParams(trees=5))

    def get_leaf_value(node_index: int, row: np.ndarray) -> float:
        feature, threshold, left, right, value = ensemble.nodes[node_index]
        return (
            value
            if left == node_index
            else get_leaf_value(left if row[feature] <= threshold else right, row)
        )

    log_odds = [
        ensemble.base + sum(get_leaf_value(root, row) for root in ensemble.roots)
        for row in wavy[0][:50]
    ]
    assert ensemble.probability(wavy[0][:50]) == pytest.approx(
        sigmoid(np.array(log_odds))
    )
