"""Dictionary-encode the words in a batch of texts so that features are computed once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 multipliers, used to mix the input across all 64 bits.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Encoded words in reading order. `codes` indexes `vocabulary`, and `owners` holds each word's text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenise texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
        return cls.listed(pc.ascii_split_whitespace(texts))

    @classmethod
    def listed(cls, token_lists: pa.ListArray) -> Words:
        """Build from one list of tokens per text, dropping blank tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        text_indices = np.repeat(
            np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
        )
        return cls(
            encoded.dictionary,
            codes[non_blank].astype(np.int64),
            text_indices[non_blank],
            len(token_lists),
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to `selection`."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum word values for each text, given one integer value per vocabulary entry."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all `width`-word windows that lie within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word within each text, using zero for the first word."""
        shifted = np.zeros_like(values)
        shifted[1:] = np.where(self.owners[1:] == self.owners[:-1], values[:-1], 0)
        return shifted


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(string, seed) for string in encoded),
        np.uint64,
        len(encoded),
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    mixed = first * _GOLDEN + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _SCRAMBLE
    return mixed ^ (mixed >> np.uint64(31))


def factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `keys` in order of first appearance, and each key's index into that array."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
