"""Score toxicity as a text's likelihood ratio under two Kneser-Ney models, one toxic and one ordinary.

Each class has an interpolated bigram model that backs off to its continuation counts (the number of distinct
words preceding a word). The mass discounted from those counts forms one backoff distribution shared by both
classes. A rare expression is therefore about equally likely in both, and only recurring ones are evidence.

Three design choices keep the ratio from measuring anything but the class. A bigram counts once per distinct
two-word context, so a passage duplicated a thousand times counts once. The larger class's counts are scaled
to the size of the smaller, so the same discount smooths both equally. Counts that differ only moderately
are pooled: otherwise a class with slightly more French would be favoured by every French word, and a hundred
such words would outweigh a single insult.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from flowledger.llm.batches import (
    from_bytes,
    to_list_array,
    map_text_batches,
    ship_library,
    iter_slices,
    to_struct_array,
    get_text_buffers,
)
from flowledger.llm.corpus import join_labels, text_or_empty
from flowledger.llm.fitting import minimise, sigmoid
from flowledger.llm.words import Words, hash_strings, hash_pairs
from flowledger.session import COMPACT_CODEC, stage_to_parquet

CLASSES = ("ordinary", "toxic")

# Number of hash bits in a word id; id zero marks the start of a text.
WORD_BITS = 31

# Class counts are pooled unless one exceeds CONTRAST times the other by more than the margin.
# Bigrams far outnumber words, so more of them differ by chance and they need a larger margin.
CONTRAST = 8
WORD_MARGIN = 3
BIGRAM_MARGIN = 8

# Pseudo-count of neutral words added when normalising the log ratio by length, so short texts are weak evidence.
PRIOR_WORDS = 20

# One in CALIBRATION_FOLDS labelled documents is held out to calibrate the score. The slope is weakly regularised
# towards a prior, just enough to stay finite when the classes are perfectly separable.
CALIBRATION_FOLDS = 5
PRIOR_SLOPE = 100.0
PRIOR_STRENGTH = 0.05

# A text without evidence gets the labels' prior odds, capped at this value even if most labels are toxic.
MAX_PRIOR_ODDS = 1 / 3

# Held-out documents are grouped by log ratio, rounded to this many decimal places.
RATIO_DECIMALS = 5

# Shuffle bigrams as sorted lists, one per bucket and LISTED_BYTES of text: half the size of individual rows.
BIGRAM_BUCKETS = 2048
LISTED_BYTES = 8 << 20

# Above this vocabulary size, words whose counts cancel out of every ratio are pruned and treated as unseen.
SMALL_VOCABULARY = 100_000

_ROUNDING_TOLERANCE = 1e-6
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„–—…"


@dataclass(frozen=True)
class _LookupTable:
    """Numeric columns indexed by sorted `keys`. Missing keys map to a trailing sentinel row of zeros."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collected(cls, df: DataFrame) -> _LookupTable:
        keys, *columns = (
            column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns
        )
        return cls(
            np.append(keys, -1), np.pad(np.array(columns, np.float32), [(0, 0), (0, 1)])
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys[:-1], keys)
        return self.values[:, np.where(self.keys[indices] == keys, indices, -1)].astype(
            np.float64
        )


def count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each `bigram` in (`text`, 0/1 `label`, `held_out`) by class, over `all` rows and training (`fitted`) rows."""
    ship_library(examples.sparkSession)
    bigram_lists = examples.select(
        "label", "held_out", text_or_empty().alias("text")
    ).mapInArrow(
        _build_bigram_lists,
        "label long, held_out boolean, bucket long, bigram array<long>, context array<int>",
    )
    deduplicated_df = (
        bigram_lists.repartition("bucket")
        .select("bucket", "label", "held_out", inline(arrays_zip("bigram", "context")))
        .groupBy("bucket", "label", "bigram", "context")
        .agg(F.min("held_out").alias("held_out"))
    )

    def count_by_class(condition: Column) -> Column:
        return struct(
            *(
                count_if(condition & (col("label") == label)).alias(name)
                for label, name in enumerate(CLASSES)
            )
        )

    all_counts = count_by_class(lit(True))
    train_counts = count_by_class(~col("held_out"))
    return (
        deduplicated_df.groupBy("bucket", "bigram")
        .agg(all_counts.alias("all"), train_counts.alias("fitted"))
        .drop("bucket")
    )


@dataclass(frozen=True)
class KneserNeyPair:
    """Kneser-Ney language models for both classes. All columns follow the order of `CLASSES`.

    `bigrams` holds the counts after discounting. `histories` holds their sum per preceding word, followed by the
    discount mass for that word. `continuations` holds the number of bigrams that end in each word.
    `continuation_totals` holds their sum over all words, followed by their total discount mass.
    """

    discount: float
    bigrams: _LookupTable
    histories: _LookupTable
    continuations: _LookupTable
    continuation_totals: np.ndarray

    @classmethod
    def estimate(cls, counts: DataFrame, discount: float) -> KneserNeyPair:
        """Estimate both models from materialised counts per `bigram` and class.

        Spark aggregates all counts, but only entries that can affect a ratio are collected: bigrams and words with
        counts above the discount, and the words of those bigrams. Any other history backs off entirely.
        """
        totals = counts.agg(*map(F.sum, CLASSES)).first()
        min_total = min(filter(None, totals), default=1)
        scaled_counts = [
            col(name) * (min_total / (total or 1))
            for name, total in zip(CLASSES, totals)
        ]
        pooled_counts = _pool_similar_counts(scaled_counts, BIGRAM_MARGIN)
        discount_mass = [least(count, lit(discount)) for count in pooled_counts]
        discounted_counts = [
            greatest(count - discount, lit(0)) for count in pooled_counts
        ]
        continuation_counts = _pool_similar_counts(
            [F.sum(least(count, lit(1))) for count in scaled_counts], WORD_MARGIN
        )
        history = shiftright("bigram", WORD_BITS)
        word = col("bigram") % (1 << WORD_BITS)
        exceeds_discount = greatest(*discounted_counts) > 0
        histories = counts.withColumn("word", history).join(
            broadcast(
                counts.filter(exceeds_discount).select(history.alias("word")).distinct()
            ),
            "word",
            "semi",
        )
        words = stage_to_parquet(
            counts.groupBy(word)
            .agg(F.max(exceeds_discount), *continuation_counts)
            .toDF("word", "ends_bigram", *CLASSES)
        )
        n_words, *continuation_totals = words.agg(
            F.count("*"),
            *map(F.sum, CLASSES),
            *(F.sum(least(name, lit(discount))) for name in CLASSES),
        ).first()
        if n_words > SMALL_VOCABULARY:
            words = words.filter(col("ends_bigram") | (greatest(*CLASSES) > discount))
        return cls(
            discount,
            _LookupTable.collected(
                counts.filter(exceeds_discount).select("bigram", *discounted_counts)
            ),
            _LookupTable.collected(
                histories.groupBy("word").agg(
                    *map(F.sum, discounted_counts + discount_mass)
                )
            ),
            _LookupTable.collected(words.select("word", *CLASSES)),
            np.array([value or 0.0 for value in continuation_totals]).reshape(
                2, len(CLASSES), 1
            ),
        )

    def word_probabilities(self, words: np.ndarray) -> np.ndarray:
        """Return each word's per-class probability given an unseen history. Unseen words share one pseudo-count."""
        total, discount_mass = self.continuation_totals
        counts = self.continuations[words]
        backoff = (
            np.minimum(counts, self.discount).sum(axis=0) + 2.0**-WORD_BITS
        ) / (discount_mass.sum() + 1)
        return _interpolate_probability(
            np.maximum(counts - self.discount, 0), discount_mass, total, backoff
        )

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-class log-likelihoods and the word count of each text."""
        words, ids = _compute_word_ids(texts)
        ids_with_start = np.append(0, ids)
        previous_codes = words.previous(words.codes + 1)
        discounted_totals, discount_mass = np.split(
            self.histories[ids_with_start][:, previous_codes], 2
        )
        # Add one extra discount so a history seen only by the other class can also back off.
        discount_mass += self.discount
        discounted_counts = self.bigrams[
            ids_with_start[previous_codes] << WORD_BITS | ids[words.codes]
        ]
        probabilities = _interpolate_probability(
            discounted_counts,
            discount_mass,
            discounted_totals + discount_mass,
            self.word_probabilities(ids)[:, words.codes],
        )
        return (
            np.array(
                [
                    np.bincount(words.owners, row, len(texts))
                    for row in np.log(probabilities)
                ]
            ),
            words.count(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Language models and a linear calibration from their per-word log ratio to the log-odds of toxicity."""

    models: KneserNeyPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, discount: float = 0.75
    ) -> ToxicityModel:
        """Train on the 0/1 `toxic` column of `labels`, calibrating on a held-out fifth with models fit on the rest.

        The final models use the full text of every labelled document; see `corpus.join_labels` for null and
        duplicate label handling. With no labels, or no toxic labels, no text is predicted toxic.
        """
        examples = join_labels(docs, labels.selectExpr("doc_id", "toxic > 0 AS label"))
        examples = examples.withColumn(
            "held_out", pmod("draw", lit(CALIBRATION_FOLDS)) == 0
        )
        has_both_classes = examples.filter("NOT held_out").select(
            "label"
        ).distinct().count() == len(CLASSES)
        counts = stage_to_parquet(
            count_bigrams(examples.filter(lit(has_both_classes))),
            compression=COMPACT_CODEC,
        )
        (prior_odds,) = labels.selectExpr(
            "(count_if(toxic > 0) + 1) / (count_if(toxic <= 0) + 1)"
        ).first()
        intercept = np.log(min(prior_odds, MAX_PRIOR_ODDS))
        model = cls(
            KneserNeyPair.estimate(counts.select("bigram", "fitted.*"), discount),
            PRIOR_SLOPE,
            intercept,
        )
        log_ratio = F.round(model.toxicity()["log_ratio"], RATIO_DECIMALS).alias(
            "log_ratio"
        )
        held_out_df = (
            examples.filter("held_out").select("draw", "label", log_ratio).distinct()
        )
        calibrated = model._calibrated(
            held_out_df.groupBy("label", "log_ratio").count().toArrow()
        )
        return replace(
            calibrated,
            models=KneserNeyPair.estimate(counts.select("bigram", "all.*"), discount),
        )

    def toxicity(self) -> Column:
        """Score `text`, returning `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and the per-word `log_ratio`.

        Null or wordless text has a log ratio of zero, so it gets the low prior score.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            (ordinary, toxic), n_words = self.models.log_likelihoods(texts)
            log_ratio = (toxic - ordinary) / (n_words + PRIOR_WORDS)
            score = sigmoid(self.slope * log_ratio + self.intercept)
            return to_struct_array(
                score=score,
                predicted=(score >= 0.5).astype(np.int32),
                log_ratio=log_ratio,
            )

        return map_text_batches(
            score_batch, "struct<score double, predicted int, log_ratio double>"
        )

    def _calibrated(self, held_out: pa.Table) -> ToxicityModel:
        """Refit the slope by logistic regression on held-out log ratios weighted by `count`; unchanged if there are none."""
        held_out = held_out.sort_by(
            [("label", "ascending"), ("log_ratio", "ascending")]
        )
        counts = held_out["count"].to_numpy()
        labels = held_out["label"].to_numpy()
        scaled_ratios = self.slope * held_out["log_ratio"].to_numpy()

        def loss_and_gradient(factor: np.ndarray) -> tuple[float, np.ndarray]:
            logits = factor * scaled_ratios + self.intercept
            delta = factor - 1
            loss = (
                np.logaddexp(0, logits) - labels * logits
            ) @ counts + PRIOR_STRENGTH * (delta @ delta) / 2
            return (
                loss,
                (sigmoid(logits) - labels) @ (counts * scaled_ratios)
                + PRIOR_STRENGTH * delta,
            )

        return replace(
            self,
            slope=self.slope
            * minimise(loss_and_gradient, np.ones(1), tolerance=1e-9).item(),
        )


def _pool_similar_counts(counts: list[Column], margin: float) -> list[Column]:
    """Replace both class counts with their mean unless one exceeds `CONTRAST` times the other by over `margin`."""
    exceeds_margin = (
        greatest(*counts) - CONTRAST * least(*counts) > margin + _ROUNDING_TOLERANCE
    )
    return [
        when(exceeds_margin, count).otherwise(sum(counts) / len(counts))
        for count in counts
    ]


def _interpolate_probability(
    left: np.ndarray, discount_mass: np.ndarray, total: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Interpolate the discounted counts `left` with the `backoff` probability; use `backoff` alone if `total` is zero."""
    return np.where(
        total > 0,
        (left + discount_mass * backoff) / np.where(total > 0, total, 1),
        backoff,
    )


def _compute_word_ids(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split on whitespace and punctuation, returning the words and a case-insensitive id per distinct word."""
    data, bounds = get_text_buffers(texts)
    words = Words.of(
        from_bytes(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
            bounds,
        )
    )
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    return words, (hash_strings(normalised) >> np.uint64(64 - WORD_BITS)).astype(
        np.int64
    )


def _extract_bigrams_with_context(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram ending at each word and a hash of the two words preceding that bigram."""
    words, ids = _compute_word_ids(texts)
    bigram = words.previous(ids[words.codes]) << WORD_BITS | ids[words.codes]
    context = hash_pairs(
        words.previous(words.previous(bigram)).astype(np.uint64), np.uint64(0)
    )
    return bigram, context.astype(np.int32)


def _build_bigram_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield lists of bigrams and their contexts, grouped by `label`, `held_out` and the bigram's hash `bucket`."""
    for batch in batches:
        for label, held_out in product(range(len(CLASSES)), (False, True)):
            mask = pc.and_(
                pc.equal(batch["label"], label), pc.equal(batch["held_out"], held_out)
            )
            texts = batch["text"].filter(mask)
            for part in iter_slices(texts, LISTED_BYTES):
                columns = _group_bigrams_by_bucket(texts[part])
                n_buckets = len(columns["bucket"])
                yield pa.record_batch(
                    {
                        "label": np.full(n_buckets, label),
                        "held_out": np.full(n_buckets, held_out),
                        **columns,
                    }
                )


def _group_bigrams_by_bucket(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    bigram, context = map(
        np.concatenate,
        zip(
            *(_extract_bigrams_with_context(texts[part]) for part in iter_slices(texts))
        ),
    )
    bucket = (
        hash_pairs(bigram.astype(np.uint64), np.uint64(0)) % np.uint64(BIGRAM_BUCKETS)
    ).astype(np.int16)
    order = np.argsort(bigram)
    order = order[np.argsort(bucket[order], kind="stable")]
    buckets, lengths = np.unique(bucket, return_counts=True)
    return {
        "bucket": buckets.astype(np.int64),
        "bigram": to_list_array(lengths, pa.array(bigram[order])),
        "context": to_list_array(lengths, pa.array(context[order])),
    }
