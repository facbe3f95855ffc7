"""Derive linked metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowledger.llm.batches import ship_library, iter_slices
from flowledger.llm.markup import Page
from flowledger.llm.warc import Headers, Record, digest, verify_digest

# Payloads that expand beyond this size are treated as decompression bombs and reported instead of converted.
MAX_DECOMPRESSED_BYTES = 256 << 20

_TEXT_COLUMNS = "record_type record_id refers_to target_uri warc_date source_digest block_digest problem".split()
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("record", pa.binary())]
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,8})(?:;[^\r\n]*)? *\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a `metadata` record for each response in the binary `record` column, plus a `conversion` if it has text.

    Both reference the response's record id and keep its target URI and date. The metadata is JSON containing all
    WARC and HTTP headers in order, the declared and actual digests, the page title and links, and the conversion
    record's id. The conversion contains all visible text as UTF-8. New ids are derived from the response's id and
    content, so task retries and duplicate rows produce identical records. No shuffle is required.

    Returns `record_type`, `record_id`, `refers_to`, `target_uri`, `warc_date`, `source_digest` (of the
    response payload), `block_digest`, `problem` and the new `record`. Other record types are skipped.
    Responses with a digest mismatch or truncated block are still processed, with `problem` set. An empty page
    yields an empty conversion. Null or non-WARC input yields one row with only `problem` populated.
    """
    ship_library(records.sparkSession)
    columns_ddl = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
    return records.select(col("record").cast("binary")).mapInArrow(
        _derive_batches, f"{columns_ddl}, record binary"
    )


@dataclass(frozen=True)
class HttpResponse:
    """A captured response. If there is no status line, as in a DNS response, the entire block is the `payload`."""

    status: int | None
    headers: Headers
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> HttpResponse:
        status_match = _STATUS_LINE.match(block)
        if not status_match:
            return cls(None, Headers(), block)
        head, *payload = _BLANK_LINE.split(block, maxsplit=1)
        return cls(
            int(status_match[1]),
            Headers.parse(head.partition(b"\n")[2]),
            b"".join(payload),
        )

    def text(self) -> str:
        """Decode the payload to text. Raises `ValueError` if its transfer or content encodings cannot be decoded."""
        body = self.payload
        if "chunked" in self.headers.get("Transfer-Encoding", "").lower():
            body = _decode_chunked(body)
        for encoding in reversed(
            self.headers.get("Content-Encoding", "").lower().replace(",", " ").split()
        ):
            body = body if encoding == "identity" else _decompress(body, encoding)
        bom_charsets = [
            name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
        ]
        declared_charsets = _CHARSET.findall(
            f"{self.headers.get('Content-Type')} {body[:1024].decode('latin-1')}"
        )
        for charset in (*bom_charsets, *declared_charsets):
            try:
                return body.decode(charset, "replace").encode(errors="replace").decode()
            except (LookupError, UnicodeError):
                continue
        return body.decode("utf-8", "replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Many crawlers de-chunk the body but keep the header; such bodies are returned as is."""
    chunks, pos = [], 0
    while header := _CHUNK_SIZE.match(body, pos):
        pos = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : pos])
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str) -> bytes:
    for decompressed in _iter_decompression_candidates(
        body, encoding, MAX_DECOMPRESSED_BYTES + 1
    ):
        if len(decompressed) <= MAX_DECOMPRESSED_BYTES:
            return decompressed
    raise ValueError(f"undecodable {encoding} payload")


def _iter_decompression_candidates(
    body: bytes, encoding: str, max_bytes: int
) -> Iterator[bytes]:
    """Yield up to `max_bytes` of decompressed data for each variant of `encoding` that can decode `body`."""
    if encoding == "zstd":
        with suppress(zstandard.ZstdError):
            yield zstandard.ZstdDecompressor().stream_reader(
                body, read_across_frames=True
            ).read(max_bytes)
    elif encoding in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to raw deflate, which some servers send.
        for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            with suppress(zlib.error):
                yield zlib.decompressobj(wbits).decompress(body, max_bytes)


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["record"]):
            rows = [
                row
                for data in batch["record"][row_slice].to_pylist()
                for row in _derive_rows(data or b"")
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _derive_rows(data: bytes) -> Iterator[dict]:
    try:
        source = Record.parse(data)
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if source.headers.get("WARC-Type", "").lower() != "response":
        return
    metadata, text = _extract_metadata_and_text(source)
    derived = []
    if text is not None:
        derived.append(
            _linked(source, metadata, "conversion", "text/plain; charset=utf-8", text)
        )
        metadata["conversion"] = derived[0].headers.get("WARC-Record-ID")
    derived.insert(
        0,
        _linked(
            source,
            metadata,
            "metadata",
            "application/json",
            json.dumps(metadata, ensure_ascii=False),
        ),
    )
    payload_digest = metadata["digests"]["payload"]
    for record in derived:
        headers = dict(record.headers)
        yield {
            "record_type": headers["WARC-Type"],
            "record_id": headers["WARC-Record-ID"],
            "refers_to": headers.get("WARC-Refers-To"),
            "target_uri": headers.get("WARC-Target-URI"),
            "warc_date": headers.get("WARC-Date"),
            "source_digest": payload_digest["declared"] or payload_digest["actual"],
            "block_digest": headers["WARC-Block-Digest"],
            "problem": "; ".join(metadata["problems"]) or None,
            "record": bytes(record),
        }


def _extract_metadata_and_text(source: Record) -> tuple[dict, str | None]:
    """Return a response's metadata and its text, which is None if no text can be extracted."""
    response = HttpResponse.parse(source.block)
    metadata = {
        "warc": {"version": source.version, "headers": source.headers},
        "http": {"status": response.status, "headers": response.headers},
        "digests": {},
        "problems": ["short block"] if source.missing_bytes else [],
    }
    for name, content in (("block", source.block), ("payload", response.payload)):
        declared = source.headers.get(f"WARC-{name}-Digest")
        metadata["digests"][name] = {"declared": declared, "actual": digest(content)}
        if verify_digest(declared, content) is False:
            metadata["problems"].append(f"wrong {name} digest")

    content_headers = response.headers if response.status else source.headers
    media_type = (
        content_headers.get("Content-Type", "text/html")
        .partition(";")[0]
        .strip()
        .lower()
    )
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return metadata, None
    try:
        text = response.text()
    except ValueError as error:
        metadata["problems"].append(str(error))
        return metadata, None
    if media_type == "text/plain":
        return metadata, text
    page = Page(text)
    metadata["html"] = {"title": page.title, "links": page.links}
    return metadata, "\n".join(block.text for block in page.blocks)


def _linked(
    source: Record, metadata: dict, record_type: str, content_type: str, content: str
) -> Record:
    source_id = source.headers.get("WARC-Record-ID")
    uuid_name = f"{record_type} {source_id} {source.headers.get('WARC-Target-URI')} {metadata['digests']['block']['actual']}"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
        "WARC-Date": source.headers.get("WARC-Date"),
        "WARC-Target-URI": source.headers.get("WARC-Target-URI"),
        "WARC-Refers-To": source_id,
        "Content-Type": content_type,
    }
    return Record.of(headers, content.encode())
