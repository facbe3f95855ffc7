"""Group near-duplicates using SimHash fingerprints and pivot distance tables.

A pivot is a fixed reference fingerprint. By the triangle inequality, two fingerprints within k bits have
distances to any pivot that differ by at most k, so a single larger difference prunes a candidate pair.

The tables also provide blocking keys, so most pairs are never generated. The bits are split into k + 2 groups,
each with pivots that equal a common anchor outside that group. Two fingerprints within k bits agree on at least
two groups, and for those groups' pivots they have the same pivot distance minus anchor distance. Each pair of
groups therefore buckets the fingerprints into cells, and every matching pair shares a cell. Oversized cells are
split again with new pivots until none exceeds `max_cell`: no match is lost, and no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnull, lit, struct

from flowledger.graph.components import connected_components
from flowledger.llm.batches import (
    offsets,
    map_text_batches,
    ship_library,
    get_text_buffers,
)
from flowledger.llm.corpus import stage_keys
from flowledger.llm.skew import salted_lookup
from flowledger.llm.words import Words
from flowledger.operators.joins import lookup, union_all
from flowledger.session import stage_to_parquet, stage_with_count

SHINGLE_SEED = 42
PIVOTS_PER_GROUP = 8
SCATTERED_PIVOTS = 32
_CELLS_PER_BATCH = 512


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 256
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the group's smallest id, null if
    it has none), `kept` (true for exactly one row per group, which has that id) and the `text_hash` for
    `corpus.select_docs_by_key`. Null and wordless texts have fingerprint zero, which is matched like any other.
    Exact duplicates share a fingerprint and are searched once. `max_cell` affects performance but never the result.
    """
    doc_keys = stage_keys(docs, fingerprint(shingle_words).alias("fingerprint"))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row_id"
    )
    fingerprints = stage_to_parquet(
        doc_keys.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance, max_cell)
    )
    members = stage_to_parquet(
        lookup(fingerprints, components, {"node": "fingerprint"}).withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    representative_lookup = salted_lookup(
        members, representatives, ["component"], col("fingerprint")
    ).select("fingerprint", "leader")
    return salted_lookup(
        doc_keys, representative_lookup, ["fingerprint"], col("row_id")
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row_id = leader.row_id AS kept",
        "text_hash",
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of `text`: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A text with fewer words is a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.string())
    data, bounds = get_text_buffers(
        pc.binary_join_element_wise(vocabulary, "", " ").take(words.codes)
    )
    n_words = words.count()
    is_short = (n_words > 0) & (n_words < shingle_words)
    starts = np.sort(
        np.concatenate(
            [words.window_starts(shingle_words), offsets(n_words)[:-1][is_short]]
        )
    )
    text_indices = words.owners[starts]
    stops = starts + np.minimum(n_words[text_indices], shingle_words)

    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(bounds[starts].tolist(), (bounds[stops] - 1).tolist())
    hashes = np.fromiter(
        (digest(buffer[start:stop], SHINGLE_SEED) for start, stop in spans),
        np.uint64,
        len(starts),
    )

    n_shingles = np.bincount(text_indices, minlength=len(texts))
    has_shingles = n_shingles > 0
    shingle_offsets = offsets(n_shingles)[:-1][has_shingles]
    result = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
        result[has_shingles] |= (2 * bit_counts > n_shingles[has_shingles]).astype(
            np.uint64
        ) << bit
    return pa.array(result.view(np.int64))


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints: an `anchor`, a row of `local` pivots per bit group, and fully random `scattered` pivots."""

    anchor: np.uint64
    local: np.ndarray
    scattered: np.ndarray

    @classmethod
    def drawn(cls, max_distance: int, seed: int) -> Pivots:
        rng = np.random.default_rng(seed)
        random_uint64 = partial(rng.integers, 0, 2**64, dtype=np.uint64)
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        group_masks = np.array(
            [[group.sum()] for group in np.array_split(bits, max_distance + 2)]
        )
        anchor = random_uint64()
        return cls(
            anchor,
            anchor
            ^ (random_uint64((len(group_masks), PIVOTS_PER_GROUP)) & group_masks),
            random_uint64(SCATTERED_PIVOTS),
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to each pivot."""
        pivots = np.concatenate([[self.anchor], self.local.ravel(), self.scattered])
        return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)

    def divide(self, members: DataFrame) -> DataFrame:
        """Assign each (`cell`, `fingerprint`) row to one subcell per pair of bit groups."""

        def distance_sql(pivot: np.uint64) -> str:
            return f"bit_count(fingerprint ^ {pivot.view(np.int64)}L)"

        relative_distances = (
            ", ".join(
                f"{distance_sql(pivot)} - {distance_sql(self.anchor)}" for pivot in row
            )
            for row in self.local
        )
        hashed_df = members.selectExpr(
            "*",
            *(
                f"xxhash64({row}) AS place{group}"
                for group, row in enumerate(relative_distances)
            ),
        )
        subcell_exprs = (
            f"xxhash64(cell, {a}, {b}, place{a}, place{b})"
            for a, b in combinations(range(len(self.local)), 2)
        )
        return hashed_df.selectExpr(
            f"explode(array({', '.join(subcell_exprs)})) AS cell", "fingerprint"
        )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_cell: int = 256
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `max_distance` bits.

    The input `fingerprint` values must be distinct and materialised. Each cell emits fewer edges than it has
    members, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance <= 62 or max_cell < 2 ** (max_distance + 2):
        raise ValueError(
            "max_distance must lie between 0 and 62, and max_cell be at least 2 ** (max_distance + 2)"
        )
    ship_library(fingerprints.sparkSession)
    pending_df = fingerprints.select(lit(0).cast("long").alias("cell"), "fingerprint")
    is_oversized = col("count") > max_cell
    bounded_dfs = []
    for depth in count():
        members = Pivots.drawn(max_distance, depth).divide(pending_df)
        cell_sizes = members.groupBy("cell").count().filter("count > 1")
        members_with_size, n_oversized = stage_with_count(
            salted_lookup(members, cell_sizes, ["cell"], col("fingerprint"), "inner"),
            is_oversized,
        )
        bounded_dfs.append(members_with_size.filter(~is_oversized))
        if not n_oversized:
            break
        pending_df = members_with_size.filter(is_oversized).drop("count")
    cells = (
        union_all(bounded_dfs)
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
        .drop("cell")
    )
    find_edges = partial(
        _find_cell_edges,
        pivots=Pivots.drawn(max_distance, 0),
        max_distance=max_distance,
    )
    return cells.mapInArrow(find_edges, "fingerprint long, reaches long")


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CELLS_PER_BATCH):
            cells = batch["members"][start : start + _CELLS_PER_BATCH]
            cell_sizes = pc.list_value_length(cells).to_numpy()
            members = cells.flatten().to_numpy()
            # Sort within each cell so task retries produce the same edges regardless of input order.
            members = members[
                np.lexsort((members, np.repeat(np.arange(len(cells)), cell_sizes)))
            ]
            roots = _find_component_roots(
                len(members),
                *_find_matching_pairs(
                    members.view(np.uint64), cell_sizes, pivots, max_distance
                ),
            )
            is_non_root = roots != np.arange(len(members))
            yield pa.record_batch(
                {
                    "fingerprint": members[is_non_root],
                    "reaches": members[roots[is_non_root]],
                }
            )


def _find_matching_pairs(
    members: np.ndarray, cell_sizes: np.ndarray, pivots: Pivots, max_distance: int
) -> np.ndarray:
    """Return index pairs within each cell that pass the pivot filter and the exact Hamming distance check."""
    distances = pivots.table(members)
    cell_ends = np.repeat(offsets(cell_sizes)[1:], cell_sizes)
    indices = np.arange(len(members))
    pairs = []
    for step in range(1, cell_sizes.max()):
        indices = indices[indices + step < cell_ends[indices]]
        candidates = indices[
            np.abs(distances[indices] - distances[indices + step]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(members[candidates] ^ members[candidates + step])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + step]))
    return np.concatenate(pairs, axis=1)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        min_roots = np.minimum(roots[src], roots[dst])
        np.minimum.at(roots, src, min_roots)
        np.minimum.at(roots, dst, min_roots)
        roots = roots[roots]
    return roots
