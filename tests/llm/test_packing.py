"""Tests for tokenizing documents into pieces and packing each piece once into a near-minimal number of sequences."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from math import ceil
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowledger.llm.jobs import get_tokenizer_path
from flowledger.llm.packing import pack_sequences, sequences
from flowledger.llm.packing_plan import best_fit_decreasing, plan_patterns
from flowledger.llm.pieces import tokenize_into_pieces
from tests.llm.texts import make_documents_df, make_edge_case_documents
from tests.tables import sort_rows, collect_rows


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        free = min(
            (free for free in free_capacities if free >= length), default=capacity
        )
        if free < capacity:
            free_capacities.remove(free)
        free_capacities.append(free - length)
    return sorted(free_capacities)


def assert_gapless(placements: list[tuple[int, int, int]], capacity: int) -> None:
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_tokenizer_ids_with_short_piece_first(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    whitespace_cases = [
        "".join(parts) for parts in product([" ", "\n", " ", "a", "'s", "“"], repeat=4)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(whitespace_cases, 100),
        (50, "a" + " a" * 6),
        (51, "a" + " a" * 7),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -8))):
            start = max(0, stop - 8)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    np.array(token_ids[start:stop], "<u4").tobytes(),
                )
            )
    assert collect_rows(
        tokenize_into_pieces(
            make_documents_df(spark, rows), get_tokenizer_path(name), max_tokens=8
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("longest", [3, 25, 70, 100])
@pytest.mark.parametrize("n_pieces", [1, 30, 2_000])
def test_plan_uses_each_piece_once_and_is_near_or_better_than_best_fit(
    longest, n_pieces
):
    lengths = Random(longest).choices(range(1, longest + 1), k=n_pieces)
    patterns = plan_patterns(Counter(lengths), 100)
    packed_sequences = [
        list(pattern.lengths.elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]
    assert sorted(
        length for sequence in packed_sequences for length in sequence
    ) == sorted(lengths)
    assert max(map(sum, packed_sequences)) <= 100

    free_capacities = reference_best_fit(lengths, 100)
    assert [
        free
        for free, _, count in best_fit_decreasing(Counter(lengths), 100)
        for _ in range(count)
    ] == free_capacities
    assert len(packed_sequences) <= 1.002 * len(free_capacities)


@pytest.mark.parametrize("lengths", [(5, 3, 2, 4, 4, 2), (51, 26, 23, 27, 27, 23, 23)])
def test_exact_fit_patterns_beat_best_fit_and_scale_to_billions_of_pieces(lengths):
    capacity = sum(lengths) // 2
    counts = {length: lengths.count(length) * 10**9 for length in lengths}
    assert (
        sum(pattern.sequences for pattern in plan_patterns(counts, capacity))
        == 2 * 10**9
    )
    assert len(reference_best_fit(list(lengths), capacity)) == 3
    assert (
        sum(pattern.sequences for pattern in plan_patterns(Counter(lengths), capacity))
        == 2
    )


def test_packs_all_pieces_with_skewed_lengths_and_duplicate_rows(spark):
    pieces_df = spark.range(9_000).selectExpr(
        "nullif(id % 500, 0) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, 1 + id % 50) AS length",
        "'theirs' AS offset",
    )
    packed_df = pack_sequences(pieces_df, 64)
    assert collect_rows(packed_df, "doc_id", "length") == collect_rows(
        pieces_df, "doc_id", "length"
    )
    placements = collect_rows(packed_df, "sequence_id", "offset", "length")
    assert_gapless(placements, 64)
    assert len({sequence_id for sequence_id, _, _ in placements}) <= 1.005 * ceil(
        sum(length for _, _, length in placements) / 64
    )


def test_sequences_contain_piece_token_ids_at_assigned_offsets(spark):
    packed_df = pack_sequences(
        tokenize_into_pieces(
            make_documents_df(spark, make_edge_case_documents()[:11]),
            get_tokenizer_path("byte_bpe_50k.json"),
            16,
        ),
        16,
    )
    sequence_bytes = dict(collect_rows(sequences(packed_df), "sequence_id", "ids"))
    pieces = collect_rows(packed_df, "sequence_id", "offset", "ids")
    assert all(
        sequence_bytes[sequence_id][4 * offset :].startswith(token_ids)
        for sequence_id, offset, token_ids in pieces
    )
    assert sum(map(len, sequence_bytes.values())) == sum(
        len(token_ids) for _, _, token_ids in pieces
    )


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark):
    assert pack_sequences(
        tokenize_into_pieces(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9 AS length"), 8
        )
