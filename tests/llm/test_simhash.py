"""SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from flowledger.llm.simhash import (
    Pivots,
    fingerprint,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.llm.texts import make_documents_df, make_edge_case_documents, generate_prose
from tests.tables import sort_rows, collect_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_implementation(spark, width):
    result_df = make_documents_df(spark, make_edge_case_documents()).select(
        "doc_id", fingerprint(width)
    )
    assert collect_rows(result_df) == sort_rows(
        (doc_id, reference_fingerprint(text, width))
        for doc_id, text in make_edge_case_documents()
    )


def test_null_and_blank_texts_have_zero_fingerprint(spark):
    assert collect_rows(
        make_documents_df(spark, [(1, None), (2, " ")]).select(fingerprint())
    ) == [(0,), (0,)]


def test_groups_match_connected_components_and_keep_one_row_each(spark):
    original_words = generate_prose(2, 1_500).split()
    near_duplicates = [
        " ".join(original_words[:i] + ["other"] * 3 + original_words[i + 3 :])
        for i in range(0, 1_400, 50)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(near_duplicates, 100),
        (100, near_duplicates[0]),
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {bits for _, bits in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, brute_force_pairs(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(bits: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, doc_bits in doc_fingerprints
                if doc_bits in components[bits] and doc_id is not None
            ),
            default=None,
        )

    actual = collect_rows(
        group_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in doc_fingerprints
    )
    canonical_rows = [row for row in actual if row[3]]
    assert (
        len(canonical_rows)
        == len({components[bits] for _, bits, _, _ in canonical_rows})
        == len(set(components.values()))
    )
    assert all(doc_id == component_id for doc_id, _, component_id, _ in canonical_rows)


@pytest.mark.parametrize("max_distance, max_cell", [(1, 8), (2, 16), (2, 256), (3, 32)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, max_distance, max_cell
):
    rng = Random(max_distance)

    def flip_random_bits(bits: int, positions: range, max_flips: int) -> int:
        return to_signed_int64(
            bits
            ^ sum(
                1 << position
                for position in rng.sample(positions, rng.randint(0, max_flips))
            )
        )

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        flip_random_bits(centre, range(64), max_distance) for centre in centres * 3
    } | {0, -1, -(2**63)}
    fingerprints |= {
        flip_random_bits(centres[0], range(0, 64, 3), 7) for _ in range(700)
    }
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": [*fingerprints]})),
        max_distance,
        max_cell,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, brute_force_pairs(fingerprints, max_distance)
    )


def test_pivot_tables_give_distance_lower_bound_and_prune_most_distant_pairs():
    left, noise = np.random.default_rng(1).integers(
        0, 2**64, (2, 5_000), dtype=np.uint64
    )
    right = left ^ (noise & np.uint64(0xFFFFFF))
    pivots = Pivots.drawn(max_distance=2, seed=0)
    lower_bound = np.abs(pivots.table(left) - pivots.table(right)).max(axis=1)
    assert (lower_bound <= np.bitwise_count(left ^ right)).all()
    assert (lower_bound > 2).mean() > 0.99


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()
