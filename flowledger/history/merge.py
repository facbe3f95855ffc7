"""Merged history: one stored row per distinct version of a flow, timestamped with the last run that contained it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from flowledger.flows.dimensions import HASHES
from flowledger.flows.hashes import pack_hashes
from flowledger.flows.packed import filter_packed_flows
from flowledger.functions.time import timestamp_literal
from flowledger.operators.joins import lookup
from flowledger.operators.versions import find_duplicate_keys
from flowledger.runs import Run
from flowledger.session import run_concurrently, stage_to_parquet
from flowledger.storage.findings import report_findings
from flowledger.storage.table import StoredTable

AUDIT_COLUMNS = ("_insert_time", "_update_time")


class AmbiguousMergeError(ValueError):
    """Raised when multiple incoming rows match the same stored row."""


def merge_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the unmatched stored rows, rebalanced by day. Null hash `keys` never match."""
    incoming_keys = pack_hashes(incoming.select(*keys), keys)

    def filter_unmatched(df: DataFrame) -> DataFrame:
        return df.join(incoming_keys, list(keys), "anti").hint(
            "rebalance", "transaction_date"
        )

    return filter_packed_flows(stored, filter_unmatched, keys).unionByName(incoming)


def find_duplicate_hashes(flows: DataFrame) -> DataFrame:
    """Return duplicate hash pairs with their `row_count`. Only flows that share a short hash are compared."""
    short_hash = xxhash64(*HASHES)
    candidates = stage_to_parquet(
        find_duplicate_keys(flows.select(short_hash.alias("short")), ["short"])
    )
    return find_duplicate_keys(
        lookup(flows, candidates, {"short": short_hash}, "semi"), HASHES
    )


def merge_flows(
    table: StoredTable, flows: DataFrame, run: Run, strict: bool = False
) -> None:
    """Merge the flows of `run` into `table` by row key and change hash, rewriting only the affected daily partitions.

    Flows that differ only in padding or case can share both hashes. They are all kept, and reported
    in the table's `shared_hashes` folder. If `strict`, the merge fails when they match a stored row.
    `flows` is read once and written with its existing partitioning (by day for the daily layouts). The merge
    reads those staged files and publishes them together with the retained stored rows.
    """
    if table.holds(run.sequence):
        return
    incoming_draft = table.draft(
        flows.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run.time))),
        clustered=True,
    )
    incoming = incoming_draft.read()
    duplicate_hashes = find_duplicate_hashes(incoming)

    def merge_and_publish() -> None:
        drafts = [incoming_draft]
        if table.exists:
            stored = table.read(incoming_draft.days())
            if (
                strict
                and not lookup(stored, duplicate_hashes, HASHES, "semi").isEmpty()
            ):
                raise AmbiguousMergeError(
                    f"several flows of {run.day} match one row of {table.path}"
                )
            drafts.append(
                table.draft(_get_retained_rows(stored, incoming), clustered=True)
            )
        table.publish_days(drafts, run.sequence)

    def report_duplicates() -> None:
        report_findings(
            duplicate_hashes,
            f"{table.path}/shared_hashes",
            f"hash pairs are shared by several flows of {run.day}",
        )

    run_concurrently(table.spark, merge_and_publish, report_duplicates)


def _get_retained_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merge result without the incoming rows, which have already been written."""
    stored = stored.withColumn("_written", lit(False))
    incoming = incoming.withColumn("_written", lit(True))
    return merge_rows(stored, incoming, HASHES).filter("NOT _written").drop("_written")
