"""Text quality grading using ordinal regression with a cumulative logit link.

A single weight vector over hashed features gives each text a score s, and ordered thresholds divide the scores
into grades: P(grade > grades[k]) = sigmoid(s - thresholds[k]). The weights are thus learned jointly from all grades.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from flowledger.llm.batches import (
    from_bytes,
    to_list_array,
    offsets,
    map_text_batches,
    to_struct_array,
    get_text_buffers,
)
from flowledger.llm.corpus import sample_by_label
from flowledger.llm.fitting import minimise, sigmoid
from flowledger.llm.words import Words, hash_strings, factorise, hash_pairs

# Smoothing term added to the word count when computing frequencies, so that very short texts are down-weighted.
PRIOR_WORDS = 10

_BATCH_ROWS = 1_000

# Maps letters and digits to their character class for word shapes. Non-ASCII bytes are treated as lowercase letters.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model: the ascending training `grades`, the `thresholds` between them and hashed feature `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        feature_bits: int = 18,
        penalty: float = 0.05,
        max_rows: int = 5_000,
        max_bytes: int = 24 << 20,
    ) -> OrdinalModel:
        """Fit to the integer `grade` column of `ratings` by maximum likelihood, with an L2 `penalty` on the weights.

        Training uses a sample of at most `max_rows` documents and `max_bytes` of text per grade. See
        `corpus.sample_by_label` for how null and duplicate ratings are handled. Partitioning does not affect the model.
        """
        sample = sample_by_label(
            docs, ratings.selectExpr("doc_id", "grade AS label"), max_rows, max_bytes
        )
        features = map_text_batches(
            partial(_extract_feature_lists, bits=feature_bits),
            "array<struct<feature int, value float>>",
        )
        train_table = (
            sample.sort("draw").select("label", features.alias("features")).toArrow()
        )
        grades, levels = np.unique(train_table["label"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(1 << feature_bits))
        objective = _NegativeLogLikelihood(
            train_table["features"], levels, 1 << feature_bits, penalty
        )
        return cls(
            grades,
            *objective.unpack(minimise(objective, np.zeros(objective.n_parameters))),
        )

    def rating(self, min_grade: int, min_probability: float = 0.5) -> Column:
        """Rate `text`, returning `expected_grade`, the `tail_probability` of `min_grade` or higher, and a `kept` flag.

        Text that is null or has no words scores zero, so its grade depends only on the thresholds. A model trained
        on one grade always predicts it. With no training data, `expected_grade` is null and every text is kept.
        """
        rate_batch = partial(
            self._rate, min_grade=min_grade, min_probability=min_probability
        )
        return map_text_batches(
            rate_batch,
            "struct<expected_grade double, tail_probability double, kept boolean>",
        )

    def _rate(
        self, texts: pa.Array, min_grade: int, min_probability: float
    ) -> pa.Array:
        if len(self.grades):
            text_indices, features, values = _extract_features(
                texts, len(self.weights).bit_length() - 1
            )
            scores = np.bincount(
                text_indices, values * self.weights[features], len(texts)
            )
            prob_at_least = sigmoid(
                scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            )
            expected_grade = -np.diff(prob_at_least) @ self.grades
            tail_prob = prob_at_least[:, np.searchsorted(self.grades, min_grade)]
        else:
            expected_grade = pa.nulls(len(texts), pa.float64())
            tail_prob = np.ones(len(texts))
        return to_struct_array(
            expected_grade=expected_grade,
            tail_probability=tail_prob,
            kept=tail_prob >= min_probability,
        )


class _NegativeLogLikelihood:
    """Compute the L2-regularised negative log-likelihood and its gradient.

    The parameter vector holds the weights, the first threshold and the log of each gap between consecutive
    thresholds. This parameterisation keeps the thresholds ordered.
    """

    def __init__(
        self,
        feature_lists: pa.ChunkedArray,
        levels: np.ndarray,
        n_features: int,
        penalty: float,
    ) -> None:
        # Use small zero-copy batches so that no intermediate array is as large as the full sample.
        batches = (
            chunk[start : start + _BATCH_ROWS]
            for chunk in feature_lists.chunks
            for start in range(0, len(chunk), _BATCH_ROWS)
        )
        self.parts = [
            tuple(map(np.asarray, (batch.value_lengths(), *batch.flatten().flatten())))
            for batch in batches
        ]
        self.levels = levels
        self.n_features = n_features
        self.penalty = penalty
        self.n_parameters = n_features + levels.max()

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, (first_threshold, *log_gaps) = np.split(parameters, [self.n_features])
        return np.cumsum([first_threshold, *np.exp(log_gaps)]), weights

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = self.unpack(parameters)
        scores = self._scores(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[self.levels] - scores
        upper = edges[self.levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()

        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
        grad_weights = self._by_weight(-(grad_lower + grad_upper))
        grad_thresholds = (
            np.bincount(self.levels, grad_lower)[1:]
            + np.bincount(self.levels, grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        gradient = np.concatenate(
            [grad_weights + self.penalty * weights, grad_threshold_params]
        )
        return loss + self.penalty / 2 * (weights @ weights), gradient

    def _scores(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(
                    np.repeat(np.arange(len(sizes)), sizes),
                    values * weights[features],
                    len(sizes),
                )
                for sizes, features, values in self.parts
            ]
        )

    def _by_weight(self, grad_scores: np.ndarray) -> np.ndarray:
        """Accumulate the weight gradient in row order. Per-batch subtotals would make rounding depend on batching."""
        grad_weights = np.zeros(self.n_features)
        for sizes, features, values in self.parts:
            batch_grad, grad_scores = np.split(grad_scores, [len(sizes)])
            np.add.at(grad_weights, features, np.repeat(batch_grad, sizes) * values)
        return grad_weights


def _extract_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as (text index, feature index, square root of frequency) arrays, in text order.

    Each word produces three features: the word, its shape, and its shape bigram with the previous word.
    The bigram is hashed differently when the two words are identical.
    """
    words = Words.of(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shapes = _compute_word_shapes(words.vocabulary).dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary, seed=1)[shapes.indices.to_numpy()][
        words.codes
    ]
    bigram_hashes = hash_pairs(
        words.previous(shape_hashes),
        shape_hashes + (word_hashes == words.previous(word_hashes)),
    )
    buckets = np.stack([word_hashes, shape_hashes, bigram_hashes], axis=1) >> np.uint64(
        64 - bits
    )
    keys, codes = factorise(
        ((words.owners << bits)[:, None] | buckets.astype(np.int64)).ravel()
    )
    text_indices = keys >> bits
    return (
        text_indices,
        keys & ((1 << bits) - 1),
        np.sqrt(np.bincount(codes) / (words.count() + PRIOR_WORDS)[text_indices]),
    )


def _extract_feature_lists(texts: pa.Array, bits: int) -> pa.Array:
    text_indices, features, values = _extract_features(texts, bits)
    entries = to_struct_array(
        feature=features.astype(np.int32), value=values.astype(np.float32)
    )
    return to_list_array(np.bincount(text_indices, minlength=len(texts)), entries)


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    """Map each word to its character classes, collapsing repeats: `Hello!!` becomes `Aa!` and `3.14` becomes `0.0`."""
    data, word_offsets = get_text_buffers(words)
    char_classes = np.frombuffer(_CHAR_CLASS_TABLE, np.uint8)[data]
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[word_offsets] = True
    return from_bytes(
        char_classes[is_run_start[:-1]], offsets(is_run_start)[word_offsets]
    )
