"""A day-partitioned Parquet table with atomic commits.

Spark's built-in overwrite and append modify a directory file by file, so a failed job leaves partial output.
Here each write goes to a new directory, and a small commit manifest then lists the partitions that make
up the table:

    data/write=<id>/transaction_date=2024-03-01/part-....parquet
    commits/0000000007.json

Data files are immutable and never deleted, so readers of an earlier snapshot are unaffected, and a write
can read the same partitions that it overwrites.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowledger.operators.joins import union_all
from flowledger.session import COMPACT_CODEC
from flowledger.storage.folder import Folder

PartitionDates = Iterable[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ALL_PARTITIONS = "*"
_EMPTY_MANIFEST = {"sequence": None, "columns": {}, "writes": []}


def collect_distinct_days(
    df: DataFrame, column: str = "transaction_date"
) -> list[date | None]:
    """Collect the distinct dates in `column` to the driver. This is safe because dates have low cardinality."""
    return [row[0] for row in df.select(column).distinct().collect()]


def expand_days(days: Iterable[date], before: int, after: int) -> list[date]:
    """Expand each date to include `before` preceding and `after` following days, within the valid date range."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


class StoredTable:
    """A snapshot of a table at the time it was opened, plus any writes made through this instance.

    A write may specify a `sequence`, such as a run timestamp or batch id. The write is skipped if the table
    already `holds` that sequence, which makes reruns and batch retries idempotent. A write fails if another
    writer has committed since the table was opened.

    The schema evolves to match the latest write, by column name: an added column is null in older rows,
    and a dropped column's values are lost from all rows, even if the same name is added again later.

    `day_column` applies only to a new table. If it is None, the table is unpartitioned and supports only
    replace and append. Rows are shuffled by day before writing, unless they are already `clustered` by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = "transaction_date",
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._state = next(
            self._commits(), {"version": 0, "day_column": day_column, **_EMPTY_MANIFEST}
        )
        self.day_column = self._state["day_column"]

    @property
    def exists(self) -> bool:
        return bool(self._state["columns"])

    @property
    def sequence(self) -> int | None:
        """The highest committed sequence."""
        return self._state["sequence"]

    def holds(self, sequence: int | None) -> bool:
        """Return whether `sequence` or a later one has been committed."""
        return (
            sequence is not None
            and self.sequence is not None
            and sequence <= self.sequence
        )

    def as_of(self, sequence: int) -> StoredTable:
        """Return a snapshot for time-travel reads, from before any later sequence was committed."""
        if not self.holds(sequence + 1):
            return self
        snapshot = copy(self)
        for manifest in self._commits():
            snapshot._state = manifest
            if not snapshot.holds(sequence + 1):
                return snapshot
        raise FileNotFoundError(f"{self.path} was first written after {sequence}")

    def afresh(self) -> StoredTable:
        """Return a copy with an empty manifest. Readers see the existing data until the next write replaces it."""
        empty_table = copy(self)
        empty_table._state = {**self._state, **_EMPTY_MANIFEST}
        return empty_table

    def days(self) -> list[date | None]:
        """Return the dates of the non-empty partitions, using only the manifest."""
        partitions = {
            partition for write in self._state["writes"] for partition in write["days"]
        } - {_ALL_PARTITIONS}
        return [
            None if name == _NULL_PARTITION else date.fromisoformat(name)
            for name in sorted(partitions)
        ]

    def read(self, days: PartitionDates | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days`. Pruned partitions are never listed."""
        if not self.exists:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        requested_partitions = None if days is None else _to_partition_names(days)
        paths_by_schema = defaultdict(list)
        for write in self._state["writes"]:
            for partition in write["days"]:
                if requested_partitions is None or partition in requested_partitions:
                    paths_by_schema[tuple(write["columns"].items())].append(
                        self._day_folder(write["id"], partition)
                    )
        if not paths_by_schema:
            return self._conform(self.spark.range(0).filter("false"), {})
        return union_all(
            self._scan(dict(columns), paths)
            for columns, paths in paths_by_schema.items()
        )

    def replace(
        self, df: DataFrame, sequence: int | None = None, clustered: bool = False
    ) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, sequence, clustered, lambda partition, written: False)

    def append(
        self, df: DataFrame, sequence: int | None = None, clustered: bool = False
    ) -> None:
        self._commit(df, sequence, clustered, lambda partition, written: True)

    def replace_days(
        self,
        df: DataFrame,
        emptied: PartitionDates = (),
        sequence: int | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any other partitions listed in `emptied`."""
        dropped = _to_partition_names(emptied)
        self._commit(
            df,
            sequence,
            clustered,
            lambda partition, written: partition not in written
            and partition not in dropped,
        )

    def draft(self, df: DataFrame, clustered: bool = False) -> StoredTable:
        """Write `df` to its final location and return a readable draft, not visible in this table until published."""
        write_id = f"v{self._state['version'] + 1}-{uuid.uuid4().hex}"
        self._write_files(df, write_id, clustered)
        write = {
            "id": write_id,
            "days": sorted(self._days_in(write_id)),
            "columns": dict(df.dtypes),
        }
        draft = copy(self)
        draft._state = {**self._state, "columns": write["columns"], "writes": [write]}
        return draft

    def publish_days(
        self, drafts: Sequence[StoredTable], sequence: int | None = None
    ) -> None:
        """Atomically overwrite each partition present in this table's `drafts` with their combined rows for it."""
        if not self.holds(sequence):
            self._publish(
                drafts, sequence, lambda partition, written: partition not in written
            )

    def unused_folders(self) -> list[str]:
        """Return the superseded or uncommitted partition directories that a retention policy can delete."""
        referenced = {
            (write["id"], partition)
            for write in self._state["writes"]
            for partition in write["days"]
        }
        write_ids = (name.removeprefix("write=") for name in self._folder.names("data"))
        existing = (
            (write_id, partition)
            for write_id in write_ids
            for partition in sorted(self._days_in(write_id))
        )
        return [
            self._day_folder(*entry) for entry in existing if entry not in referenced
        ]

    def _commits(self) -> Iterator[dict]:
        """Iterate over the commit manifests, newest first."""
        return (
            self._folder.read_json(f"commits/{name}")
            for name in reversed(self._folder.names("commits"))
        )

    def _commit(
        self,
        df: DataFrame,
        sequence: int | None,
        clustered: bool,
        should_retain: Callable[[str, set[str]], bool],
    ) -> None:
        if not self.holds(sequence):
            self._publish([self.draft(df, clustered)], sequence, should_retain)

    def _publish(
        self,
        drafts: Sequence[StoredTable],
        sequence: int | None,
        should_retain: Callable[[str, set[str]], bool],
    ) -> None:
        version = self._state["version"] + 1
        new_writes = [write for draft in drafts for write in draft._state["writes"]]
        written_partitions = {
            partition for write in new_writes for partition in write["days"]
        }
        columns = new_writes[-1]["columns"]
        writes = [
            {
                "id": write["id"],
                "days": [
                    partition
                    for partition in write["days"]
                    if should_retain(partition, written_partitions)
                ],
                "columns": {
                    name: dtype
                    for name, dtype in write["columns"].items()
                    if name in columns
                },
            }
            for write in self._state["writes"]
        ]
        writes.extend(new_writes)
        manifest = {
            "version": version,
            "sequence": self.sequence if sequence is None else sequence,
            "day_column": self.day_column,
            "columns": columns,
            "writes": [write for write in writes if write["days"]],
        }
        self._folder.publish_json(f"commits/{version:010d}.json", manifest)
        self._state = manifest

    def _write_files(self, df: DataFrame, write_id: str, clustered: bool) -> None:
        output_path = self._day_folder(write_id, _ALL_PARTITIONS)
        if self.day_column is None:
            df.write.parquet(output_path, compression=COMPACT_CODEC)
        else:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            clustered_df = df if clustered else df.hint("rebalance", self.day_column)
            clustered_df.write.parquet(
                output_path, partitionBy=self.day_column, compression=COMPACT_CODEC
            )

    def _days_in(self, write_id: str) -> set[str]:
        if self.day_column is None:
            return {_ALL_PARTITIONS}
        return {
            name.partition("=")[2]
            for name in self._folder.names(f"data/write={write_id}")
        }

    def _day_folder(self, write_id: str, partition: str) -> str:
        write_dir = f"{self.path}/data/write={write_id}"
        return (
            write_dir
            if partition == _ALL_PARTITIONS
            else f"{write_dir}/{self.day_column}={partition}"
        )

    def _scan(self, stored_columns: dict[str, str], paths: list[str]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in stored_columns.items()
        )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return self._conform(reader.parquet(*paths), stored_columns)

    def _conform(self, df: DataFrame, stored_columns: dict[str, str]) -> DataFrame:
        """Cast `df` to the current table schema, filling columns absent from `stored_columns` with nulls."""
        column_exprs = {name: f"`{name}`" for name in stored_columns}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in self._state["columns"].items()
            )
        )


def _to_partition_names(days: PartitionDates) -> set[str]:
    return {_NULL_PARTITION if day is None else day.isoformat() for day in days}
