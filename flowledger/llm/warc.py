"""Parse, read and write WARC records and files (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowledger.llm.batches import ship_library, iter_slices

_DOUBLE_CRLF = b"\r\n\r\n"
_MAGIC = b"WARC/"
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_RECORD_SCHEMA = pa.schema(
    {"record": pa.binary(), "file": pa.string(), "is_short": pa.bool_()}
)


class Headers(list[tuple[str, str]]):
    """Ordered WARC or HTTP header fields. Duplicate names are allowed."""

    @classmethod
    def parse(cls, raw_headers: bytes) -> Headers:
        fields = (
            line.partition(":")
            for line in _HEADER_CONTINUATION.sub(
                " ", raw_headers.decode("utf-8", "replace")
            ).split("\n")
        )
        return cls(
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        )

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self if key.lower() == lower_name), default
        )


@dataclass(frozen=True)
class Record:
    headers: Headers
    block: bytes
    version: str = "WARC/1.1"

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse a record, allowing a truncated block. Raise `ValueError` unless `data` starts with a WARC header."""
        header_bytes, separator, body = data.partition(_DOUBLE_CRLF)
        version, _, fields = header_bytes.partition(b"\r\n")
        headers = Headers.parse(fields)
        if (
            not version.startswith(_MAGIC)
            or not separator
            or not headers.get("Content-Length", "").isdecimal()
        ):
            raise ValueError("not a WARC record")
        return cls(
            headers,
            body[: int(headers.get("Content-Length"))],
            version.decode("ascii", "replace"),
        )

    @classmethod
    def of(cls, fields: dict[str, str | None], block: bytes) -> Record:
        """Build a record from the non-empty `fields`, adding the block digest and content length."""
        all_fields = {
            **fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        return cls(
            Headers((name, value) for name, value in all_fields.items() if value), block
        )

    @property
    def missing_bytes(self) -> int:
        return int(self.headers.get("Content-Length")) - len(self.block)

    def __bytes__(self) -> bytes:
        lines = [self.version, *(f"{name}: {value}" for name, value in self.headers)]
        return "\r\n".join(lines).encode() + _DOUBLE_CRLF + self.block + _DOUBLE_CRLF


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check `data` against a prefixed Base32 or hex digest. Return None for a missing digest or unknown algorithm."""
    label, _, value = (expected or "").lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a binary `record` column, one row per record.

    Files are streamed, never fully loaded into memory. Malformed data is also returned as a row.
    Uncompressed files are split across tasks. A first pass finds files where a record's `Content-Length`
    extends past the data read by its task, which can happen when the payload is itself a WARC file. Each such
    file is sorted back into its original order and reassembled in a single task, like a compressed file.
    """
    ship_library(spark)
    chunks = spark.read.text(path, lineSep=(_DOUBLE_CRLF + _MAGIC).decode()).select(
        col("value").cast("binary"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        expr(
            "_metadata.file_block_start + _metadata.file_block_length < _metadata.file_size AS continues"
        ),
    )

    def reassemble(df: DataFrame) -> DataFrame:
        return df.select("value", "file", "start").mapInArrow(
            _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
        )

    files_to_merge = (
        reassemble(chunks.where("continues"))
        .where("is_short")
        .select("file")
        .distinct()
        .collect()
    )
    if not files_to_merge:
        return reassemble(chunks).select("record")
    needs_merge = col("file").isin([row.file for row in files_to_merge])
    indexed_chunks = chunks.where(needs_merge).withColumn(
        "place", monotonically_increasing_id()
    )
    merged_splits = (
        indexed_chunks.repartition("file")
        .sortWithinPartitions("file", "start", "place")
        .withColumn("start", lit(0))
    )
    return (
        reassemble(chunks.where(~needs_merge))
        .union(reassemble(merged_splits))
        .select("record")
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, one WARC file per partition, with file-level compression."""
    trimmed_record = substring("record", 1, length("record") - len(_DOUBLE_CRLF)).cast(
        "string"
    )
    records.where("record IS NOT NULL").select(trimmed_record).write.text(
        path, compression, lineSep=_DOUBLE_CRLF.decode()
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble records from text reader chunks, since the reader also splits on delimiters inside payloads."""
    parts, missing_bytes, current_split = [], 0, None

    def build_record_rows() -> list[dict]:
        # The reader strips the record terminator, except from the last record in a file.
        record = b"".join(parts) + (b"" if missing_bytes else _DOUBLE_CRLF)
        return (
            [
                {
                    "record": record,
                    "file": current_split[0],
                    "is_short": missing_bytes > 0,
                }
            ]
            if parts
            else []
        )

    for batch in batches:
        for row_slice in iter_slices(batch["value"]):
            records = []
            for chunk, file, start in zip(
                *(column.to_pylist() for column in batch[row_slice].columns)
            ):
                if (file, start) == current_split and missing_bytes > 0:
                    parts.append(_DOUBLE_CRLF + _MAGIC + chunk)
                    missing_bytes -= len(parts[-1])
                else:
                    records += build_record_rows()
                    parts = [
                        (
                            chunk
                            if start == 0 and (file, start) != current_split
                            else _MAGIC + chunk
                        )
                    ]
                    missing_bytes, current_split = _find_block_end(parts[0]) - len(
                        parts[0]
                    ), (file, start)
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
    yield pa.RecordBatch.from_pylist(build_record_rows(), _RECORD_SCHEMA)


def _find_block_end(first_chunk: bytes) -> int:
    """Return the end offset of the record's block, or 0 if `first_chunk` does not start a valid record."""
    header_bytes = first_chunk.partition(_DOUBLE_CRLF)[0] + _DOUBLE_CRLF
    try:
        return len(header_bytes) + Record.parse(header_bytes).missing_bytes
    except ValueError:
        return 0
