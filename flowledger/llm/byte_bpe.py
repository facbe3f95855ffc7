"""Byte-level BPE implemented as Spark expressions that apply merges to the bytes of each distinct word.

Frequent words are encoded once into a size-limited lexicon. Texts are then pre-tokenized in blocks, and the
same higher-order functions encode each block's distinct words that are missing from the lexicon. Each document
looks up its token ids within its block, so text is never shuffled and frequent words cannot cause skew.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    raise_error,
    regexp_extract_all,
    shiftleft,
    shiftright,
    struct,
    transform,
    zip_with,
)

from flowledger.llm.batches import (
    to_list_array,
    ship_library,
    iter_slices,
    to_struct_array,
    get_text_buffers,
)
from flowledger.llm.chunks import ChunkedTexts
from flowledger.llm.corpus import text_or_empty

# Pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lexicon is collected on the driver and sent to every task, at about 40 bytes per word.
LEXICON_WORDS = 600_000
_NEW_WORDS_PER_DOC = 25
_WORDS_PER_TASK = 110_000

# Bytes of text per block. Words are deduplicated within each block.
BLOCK_BYTES = 8 << 20

# The Spark merge expression is quadratic in word length.
MAX_FOLDED_BYTES = 255

# Each word piece is packed into one integer. From low to high bits: token id, position in the word, and rank of
# its merge with the next piece. The minimum piece is therefore the next merge, with ties going to the leftmost.
_FIELD_BITS = 20
_RANK_SHIFT = 2 * _FIELD_BITS
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_POSITION_MASK = _FIELD_MASK << _FIELD_BITS
_NO_MERGE = _FIELD_MASK << _RANK_SHIFT


class ByteBpe:
    """A byte-level BPE tokenizer. `ranks` maps each token to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.size = ranks, len(ranks)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a vocabulary needs a token for every byte")
        if self.size >= _FIELD_MASK or set(ranks.values()) != set(range(self.size)):
            raise ValueError(
                f"ranks must count from zero without a gap, and stay below {_FIELD_MASK}"
            )

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a vocabulary from a driver-local file with one Base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self,
        docs: DataFrame,
        lexicon_words: int = LEXICON_WORDS,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return `doc_id` and token `ids` for every (`doc_id`, `text`) row, including duplicate rows and null ids.

        Null or empty text yields no tokens. No special tokens are added, and texts are never truncated. The
        lexicon and block sizes trade memory against recomputation and do not affect the result.
        """
        ship_library(docs.sparkSession)
        pre_tokenizer = _PreTokenizer(
            self.ranks, self._lexicon(docs, lexicon_words), block_bytes
        )
        blocks_df = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).mapInArrow(
            pre_tokenizer.blocks,
            "known array<array<int>>, spelled array<array<long>>, docs array<struct<doc_id long, words array<int>>>",
        )

        def encode_docs(ids_by_word: Column) -> Column:
            def encode_doc(doc: Column) -> Column:
                word_tokens = transform(
                    doc["words"], lambda word_idx: ids_by_word[word_idx]
                )
                return struct(
                    doc["doc_id"].alias("doc_id"), flatten(word_tokens).alias("ids")
                )

            return transform("docs", encode_doc)

        def encode_words(rank_map: Column) -> Column:
            return zip_with(
                "known",
                "spelled",
                lambda ids, word: _if(ids.isNull(), self._fold(word, rank_map), ids),
            )

        return blocks_df.select(
            inline(_let(_let(self._rank_map, encode_words), encode_docs))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token `ids` to bytes. Null input returns null, and an out-of-vocabulary id raises an error."""
        return _concat_pieces(ids, sorted(self.ranks, key=self.ranks.get))

    def serialise(self, ids: Column) -> Column:
        """Pack `ids` as little-endian unsigned 32-bit integers, the format used in binary token files."""
        return _concat_pieces(
            ids, [rank.to_bytes(4, "little") for rank in range(self.size)]
        )

    def _lexicon(self, docs: DataFrame, size: int) -> pa.Table:
        """Build a (`word`, `ids`) lookup table of all vocabulary tokens and up to `size` most frequent other words.

        Frequencies are estimated from a sample, since any word that is missed is simply encoded later.
        """
        ranks = pa.array(self.ranks.values(), pa.int32())
        vocab_table = pa.table(
            {"word": list(self.ranks), "ids": to_list_array([1] * self.size, ranks)}
        )
        fraction = min(1.0, size / _NEW_WORDS_PER_DOC / max(1, docs.count()))
        sample_df = docs.select(text_or_empty().alias("text")).sample(fraction, seed=1)
        words_df = sample_df.select(
            explode(regexp_extract_all("text", lit(SPLIT_PATTERN), 0)).alias("word")
        )
        counts_df = (
            words_df.filter(octet_length("word") <= MAX_FOLDED_BYTES)
            .groupBy("word")
            .count()
        )
        top_words_df = (
            counts_df.sort(desc("count"), "word")
            .limit(size)
            .select(col("word").cast("binary"))
        )
        byte_tokens_df = top_words_df.repartition(
            1 + size // _WORDS_PER_TASK
        ).mapInArrow(
            _PreTokenizer(self.ranks, vocab_table).spell,
            "words array<binary>, spelled array<array<long>>",
        )
        ids = _let(
            self._rank_map,
            lambda rank_map: transform(
                "spelled", lambda word: self._fold(word, rank_map)
            ),
        )
        encoded_df = byte_tokens_df.select(
            inline(arrays_zip("words", ids)).alias("word", "ids")
        )
        return pa.concat_tables(
            [vocab_table, encoded_df.toArrow().cast(vocab_table.schema)]
        ).combine_chunks()

    @property
    def _bucket_mask(self) -> int:
        return (1 << self.size.bit_length()) - 1

    @cached_property
    def _rank_map(self) -> Column:
        """A literal lookup table of merge ranks for all token pairs whose concatenation is also a token.

        Spark map lookups are linear scans, so the table is split into small hash buckets. The bucket and the
        left token uniquely determine the right token, so the left token alone serves as the key.
        """
        buckets = defaultdict(lambda: ([], []))
        for token, rank in self.ranks.items():
            for split_pos in range(1, len(token)):
                left = self.ranks.get(token[:split_pos])
                right = self.ranks.get(token[split_pos:])
                if left is not None and right is not None:
                    left_ids, ranks = buckets[(left << 8 ^ right) & self._bucket_mask]
                    left_ids.append(left)
                    ranks.append(rank << _RANK_SHIFT)
        buckets_json = lit(
            json.dumps(
                [buckets.get(bucket_id) for bucket_id in range(self._bucket_mask + 1)]
            )
        )
        # Binding the JSON first defers parsing to the tasks, which is much faster than sending them parsed objects.
        parsed = _let(
            buckets_json, lambda text: from_json(text, "array<array<array<long>>>")
        )
        return transform(parsed, lambda bucket: map_from_arrays(bucket[0], bucket[1]))

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Merge a word's adjacent tokens in rank order and return the resulting token ids.

        The word is padded with a sentinel id at each end, so that every piece has two neighbors.
        """

        def merge_rank(left: Column, right: Column) -> Column:
            bucket = shiftleft(left, 8).bitwiseXOR(right).bitwiseAND(self._bucket_mask)
            return coalesce(rank_map[bucket][left], lit(_NO_MERGE))

        def pack_piece(token: Column, idx: Column) -> Column:
            return (
                merge_rank(token, get(word, idx + 1))
                .bitwiseOR(shiftleft(idx, _FIELD_BITS))
                .bitwiseOR(token)
            )

        def apply_merge(pieces: Column, best: Column, pos: Column) -> Column:
            token = shiftright(best, _RANK_SHIFT)
            merged = (
                merge_rank(token, _token_id(pieces[pos + 1]))
                .bitwiseOR(best.bitwiseAND(_POSITION_MASK))
                .bitwiseOR(token)
            )

            def update_pieces(previous: Column) -> Column:
                reranked = merge_rank(_token_id(previous), token).bitwiseOR(
                    previous.bitwiseAND(_POSITION_MASK | _FIELD_MASK)
                )
                return transform(
                    array_remove(pieces, pieces[pos]),
                    lambda piece: _if(
                        piece == best, merged, _if(piece == previous, reranked, piece)
                    ),
                )

            return _let(pieces[pos - 2], update_pieces)

        def merge_next(pieces: Column, _: Column) -> Column:
            def merge_if_possible(best: Column) -> Column:
                merged_pieces = _let(
                    array_position(pieces, best),
                    lambda pos: apply_merge(pieces, best, pos),
                )
                return _if(best < _NO_MERGE, merged_pieces, pieces)

            return _let(array_min(pieces), merge_if_possible)

        def extract_ids(pieces: Column) -> Column:
            return transform(
                F.slice(pieces, 2, F.size(pieces) - 2),
                lambda piece: _token_id(piece).cast("int"),
            )

        # A word that is not itself a token ends up with at least two pieces between its two sentinels.
        steps = array_repeat(lit(0), F.size(word) - 4)
        return aggregate(steps, transform(word, pack_piece), merge_next, extract_ids)


def _token_id(piece: Column) -> Column:
    return piece.bitwiseAND(_FIELD_MASK)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    return call_function("if", condition, then, otherwise)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would inline a named column into each loop that uses it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _concat_pieces(ids: Column, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate the `pieces` for `ids`. They are cast to strings, which Spark joins byte for byte in linear time."""
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    lookup = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    joined = array_join(transform(ids, lambda token_id: lookup[token_id]), "").cast(
        "binary"
    )
    out_of_range = (array_min(ids) < 0) | (array_max(ids) >= len(pieces))
    # Without an alias, the generated column name would contain the entire literal.
    return _if(
        out_of_range,
        raise_error(f"token ids must lie between 0 and {len(pieces) - 1}"),
        joined,
    ).alias("bytes")


class _PreTokenizer:
    """Prepares texts for BPE merging: each block holds its distinct words, and each document indexes into them."""

    def __init__(
        self, ranks: dict[bytes, int], lexicon: pa.Table, block_bytes: int = BLOCK_BYTES
    ) -> None:
        self.ranks = ranks
        self.lexicon = lexicon
        self.block_bytes = block_bytes
        self.split = regex.compile(SPLIT_PATTERN).findall

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], self.block_bytes):
                yield self._block(batch[row_slice])

    def spell(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row with the partition's words that are missing from the lexicon, and their byte tokens."""
        words = pa.chunked_array(
            [batch["word"] for batch in batches], pa.binary()
        ).combine_chunks()
        if new_words := words.filter(pc.invert(pc.is_in(words, self.lexicon["word"]))):
            yield _to_single_row_batch(
                words=new_words, spelled=self._spelled(new_words)
            )

    def _block(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        chunks = ChunkedTexts(docs["text"])
        chunk_words = pa.concat_arrays(
            [
                self._words(chunks.distinct[span])
                for span in iter_slices(chunks.distinct, 64 << 10)
            ]
        )
        words = chunk_words.values.dictionary_encode()
        word_indices = pa.concat_arrays(
            list(
                chunks.gather(
                    pa.ListArray.from_arrays(chunk_words.offsets, words.indices)
                )
            )
        )
        cached_ids = (
            self.lexicon["ids"]
            .take(pc.index_in(words.dictionary, self.lexicon["word"]))
            .combine_chunks()
        )
        return _to_single_row_batch(
            known=cached_ids,
            spelled=self._spelled(
                pc.if_else(cached_ids.is_null(), words.dictionary, b"")
            ),
            docs=to_struct_array(doc_id=docs["doc_id"], words=word_indices),
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        words = [self.split(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)]
        for idx in np.flatnonzero(
            pc.binary_length(chunks).to_numpy() > MAX_FOLDED_BYTES
        ):
            words[idx] = [
                piece for word in words[idx] for piece in self._foldable(word.encode())
            ]
        return pa.array(words, pa.list_(pa.binary()))

    def _spelled(self, words: pa.Array) -> pa.ListArray:
        """Convert each word to its single-byte token ids, padded with a sentinel at each end."""
        data, word_offsets = get_text_buffers(words)
        byte_to_id = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        tokens = np.insert(
            byte_to_id[data], np.repeat(word_offsets, 2)[1:-1], len(self.ranks)
        )
        return to_list_array(np.diff(word_offsets) + 2, pa.array(tokens))

    def _foldable(self, word: bytes) -> list[bytes]:
        """Return the word, or its tokens if it is too long for `_fold`. A heap applies the same merges in O(n log n)."""
        if len(word) <= MAX_FOLDED_BYTES:
            return [word]
        end_by_start = {start: start + 1 for start in range(len(word))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap = []

        def push_candidate(start: int | None) -> None:
            end = end_by_start.get(end_by_start.get(start))
            if end is not None and word[start:end] in self.ranks:
                heapq.heappush(merge_heap, (self.ranks[word[start:end]], start, end))

        for start in end_by_start:
            push_candidate(start)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if end_by_start.get(end_by_start.get(start)) == end:
                del end_by_start[end_by_start[start]]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(start_by_end.get(start))
        return [word[start:end] for start, end in end_by_start.items()]


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {name: to_list_array([len(values)], values) for name, values in columns.items()}
    )
