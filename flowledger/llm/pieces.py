"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from flowledger.llm.batches import (
    from_bytes,
    to_list_array,
    offsets,
    map_text_batches,
    iter_slices,
    to_struct_array,
    get_text_buffers,
)
from flowledger.llm.chunks import ChunkedTexts, find_chunk_boundaries

# Chunks are deduplicated per BLOCK_BYTES of text, then passed to the tokenizer in strings of about _STRING_BYTES.
BLOCK_BYTES = 32 << 20
_STRING_BYTES = 4 << 10


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row, append `end_id` and split the ids into pieces of at most `max_tokens`.

    Only documents over the limit are split, and only the first piece may be short. Returns `doc_id`, `piece` (0-based),
    `start` (token offset in the document), `length` and `ids` as little-endian unsigned 32-bit integers.
    Null or empty text yields only `end_id`. Duplicate rows and null ids produce pieces like any other row.

    `tokenizer_path` is a `tokenizers` library file on the submitting machine. Special token strings are
    encoded as ordinary text, so a document cannot inject a special token.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    tokenize_batch = partial(
        _tokenize_and_split,
        definition=Path(tokenizer_path).read_text("utf-8"),
        max_tokens=max_tokens,
        end_id=end_id,
    )
    pieces = map_text_batches(
        tokenize_batch,
        "array<struct<piece int, start long, length long, ids binary>>",
        BLOCK_BYTES,
    )
    return docs.select("doc_id", inline(pieces))


def _tokenize_and_split(
    texts: pa.Array, definition: str, max_tokens: int, end_id: int
) -> pa.Array:
    return pa.concat_arrays(
        [
            _split_token_ids(ids, max_tokens, end_id)
            for ids in _get_encoder(definition).encode(texts)
        ]
    )


def _split_token_ids(encoded: pa.ListArray, max_tokens: int, end_id: int) -> pa.Array:
    bounds = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype(
        "<u4", copy=False
    )
    sizes = np.diff(bounds) + 1
    n_pieces = -(-sizes // max_tokens)
    piece_index = np.arange(n_pieces.sum()) - np.repeat(
        offsets(n_pieces)[:-1], n_pieces
    )
    stop = np.repeat((sizes - 1) % max_tokens + 1, n_pieces) + piece_index * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * offsets(stop - start)),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_index), buffers
    ).cast(pa.binary())
    return to_list_array(
        n_pieces,
        to_struct_array(
            piece=piece_index.astype(np.int32),
            start=start,
            length=stop - start,
            ids=binary_ids,
        ),
    )


class _Encoder:
    """Tokenizer wrapper that encodes each distinct chunk once per block when the tokenizer is plain byte-level.

    Such a tokenizer always starts a token at a space before a visible character, so texts can be split
    there. Each character of a token string represents one byte, which allows mapping tokens back to chunks.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.by_chunk = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Return the token ids of each text, in batches."""
        if not self.by_chunk:
            return (pa.array([self._ids(text.as_py())]) for text in texts)
        chunks = ChunkedTexts(texts)
        return chunks.gather(self._chunk_ids(chunks.distinct))

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks, concatenating those that start at a boundary. A text's first chunk must start a new string."""
        data, bounds = get_text_buffers(chunks)
        starts = bounds[:-1]
        is_string_start = ~np.isin(starts, find_chunk_boundaries(data), kind="table")
        is_string_start[[part.start for part in iter_slices(chunks, _STRING_BYTES)]] = (
            True
        )
        strings = from_bytes(data, np.append(starts[is_string_start], len(data)))
        ids = np.concatenate([self._ids(string.as_py()) for string in strings])
        return to_list_array(
            np.diff(np.searchsorted(offsets(self.token_bytes[ids]), bounds)),
            pa.array(ids),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
