"""Quality filtering based on text statistics: two fixed rules and boosted trees trained on labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from flowledger.llm.batches import (
    to_list_array,
    offsets,
    map_text_batches,
    to_struct_array,
    get_text_buffers,
)
from flowledger.llm.boosted_trees import BoostingParams, TreeEnsemble
from flowledger.llm.corpus import sample_by_label
from flowledger.llm.words import Words, factorise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# (numerator, denominator, monotonic constraint). Quality is non-increasing in a feature with -1, non-decreasing with 1.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_upper_words", "n_words", -1),
    ("n_alphabetic_words", "n_words", 1),
    ("n_distinct_words", "n_words", 0),
    ("n_top_word", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: BoostingParams = BoostingParams(),
        max_rows: int = 10_000,
    ) -> QualityRules:
        """Train on the 0/1 `quality` column of `labels`, sampling at most `max_rows` documents per class.

        See `corpus.sample_by_label` for null and duplicate label handling. With no labels, the trees accept every text.
        """
        sample = sample_by_label(
            docs, labels.selectExpr("doc_id", "quality > 0 AS label"), max_rows
        )
        features = map_text_batches(_extract_feature_lists, "array<double>").alias(
            "features"
        )
        train_table = sample.select("draw", "label", features).toArrow().sort_by("draw")
        feature_matrix = (
            pc.list_flatten(train_table["features"])
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
        return cls(
            TreeEnsemble.fit(
                feature_matrix,
                train_table["label"].to_numpy(),
                monotonic_constraints,
                params,
            )
        )

    def verdict(self, min_probability: float = 0.5) -> Column:
        """Score `text`, returning `REPORTED_COUNTS`, `base_failed`, `kept` and the model's `probability` of good quality.

        A text fails the base rules if it has fewer than 50 words or over half of them are in repeated trigrams.
        It is kept if it passes both the base rules and the model. Null or empty text has all-zero counts, so it fails.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = compute_text_counts(texts)
            n_words = counts["n_words"]
            n_repeat_words = counts["n_repeat_words"]
            base_failed = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
            )
            probability = self.forest.probability(_build_feature_matrix(counts))
            reported_counts = {name: counts[name] for name in REPORTED_COUNTS}
            passed = ~base_failed & (probability >= min_probability)
            return to_struct_array(
                **reported_counts,
                base_failed=base_failed,
                kept=passed,
                probability=probability,
            )

        count_fields = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
        return map_text_batches(
            score_batch,
            f"struct<{count_fields}, base_failed boolean, kept boolean, probability double>",
        )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the rules' statistics over each full text. Characters are code points; lines without words are ignored."""
    words = Words.of(texts)
    lines = Words.listed(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    text_indices, pair_codes = _factorise_words_per_text(words)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(pair_codes))
    return {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(_count_characters(vocabulary, SYMBOLS)),
        "n_exclamations": words.total(_count_characters(vocabulary, b"!")),
        "n_digits": words.total(_count_characters(vocabulary, b"0123456789")),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_alphabetic_words": words.total(pc.utf8_is_alpha(vocabulary)),
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": words.count(_in_repeated_window(words, pair_codes)),
        "n_lines": lines.count(),
        "n_dup_lines": lines.count()
        - np.bincount(_factorise_words_per_text(lines)[0], minlength=len(texts)),
    }


def _factorise_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each distinct (text, word) pair and the pair code of each word occurrence."""
    vocabulary_size = max(1, len(words.vocabulary))
    distinct_pairs, pair_codes = factorise(words.owners * vocabulary_size + words.codes)
    return distinct_pairs // vocabulary_size, pair_codes


def _in_repeated_window(
    words: Words, pair_codes: np.ndarray, width: int = 3
) -> np.ndarray:
    """Flag words in an n-gram that repeats within their text. N-grams are encoded exactly, not hashed."""
    starts = words.window_starts(width)
    window_codes = pair_codes[starts]
    for step in range(1, width):
        _, window_codes = factorise(
            window_codes * len(words.vocabulary) + words.codes[starts + step]
        )
    is_repeated = np.zeros(len(pair_codes), bool)
    is_repeated[
        starts[np.bincount(window_codes)[window_codes] > 1, None] + np.arange(width)
    ] = True
    return is_repeated


def _count_characters(strings: pa.Array, characters: bytes) -> pa.Array:
    """Count occurrences of the ASCII `characters` in each string."""
    data, bounds = get_text_buffers(strings)
    return pa.array(
        np.diff(offsets(np.isin(np.arange(256), list(characters))[data])[bounds])
    )


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ],
        axis=1,
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.full(len(texts), len(FEATURES)),
        pa.array(_build_feature_matrix(compute_text_counts(texts)).ravel()),
    )
