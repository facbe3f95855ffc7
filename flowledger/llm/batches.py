"""Utilities for running vectorized functions over Arrow batches of untruncated texts with bounded memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import flowledger
from flowledger.llm.corpus import text_or_empty
from flowledger.session import new_scratch_folder
from flowledger.storage.folder import Folder

# Intermediate arrays are about 20x the size of the input text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2 << 20

_ARCHIVE_NAME = "flowledger-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers, once per application.

    If the library was imported from an archive, it came from `--py-files` and the workers already have it.
    """
    package_dir = Path(flowledger.__file__).parent
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        folder = Folder(spark, new_scratch_folder(spark))
        folder.publish(_ARCHIVE_NAME, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `values` of at most `max_bytes`. An oversized value gets its own slice, unsplit."""
    byte_offsets = offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. It receives slices of non-null texts and returns one value per text."""
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        first, *rest = (
            func(texts[row_slice]) for row_slice in iter_slices(texts, max_bytes)
        )
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([first, *rest]) if rest else first

    return apply_to_slices(text_or_empty())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of `texts`, and the text offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )


def from_bytes(data: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Build a string array, inverting `get_text_buffers`. Accepts any offsets that fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(text_offsets) - 1, pa.py_buffer(text_offsets), pa.py_buffer(data)
    )
