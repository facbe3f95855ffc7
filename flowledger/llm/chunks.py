"""Split texts at guaranteed byte-level token boundaries so that each distinct chunk is processed only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flowledger.llm.batches import from_bytes, offsets, iter_slices, get_text_buffers

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_BYTE = np.array(
    [byte > ord(" ") and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)


def find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that are followed by a visible character."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[_IS_VISIBLE_BYTE[data[spaces + 1]]]


class ChunkedTexts:
    """Texts dictionary-encoded as sequences of their `distinct` chunks, one of which may be empty."""

    def __init__(self, texts: pa.Array) -> None:
        chunk_arrays, self._per_text = zip(
            *(_split_into_chunks(texts[row_slice]) for row_slice in iter_slices(texts))
        )
        encoded = pa.chunked_array(chunk_arrays).dictionary_encode().chunks
        self._numbers = [array.indices for array in encoded]
        self.distinct = encoded[-1].dictionary

    def gather(self, chunk_values: pa.ListArray) -> Iterator[pa.ListArray]:
        """Given one list per distinct chunk, yield each text's concatenated lists, one slice of texts at a time."""
        for chunk_indices, chunk_counts in zip(self._numbers, self._per_text):
            gathered = chunk_values.take(chunk_indices)
            yield pa.ListArray.from_arrays(
                gathered.offsets.take(offsets(chunk_counts)), gathered.values
            )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks and the number of chunks per text."""
    data, text_offsets = get_text_buffers(texts)
    boundaries = find_chunk_boundaries(data)
    insert_idx = np.searchsorted(boundaries, text_offsets)
    return (
        from_bytes(data, np.insert(boundaries, insert_idx, text_offsets)).cast(
            pa.string()
        ),
        np.diff(insert_idx) + 1,
    )
