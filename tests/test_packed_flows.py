"""Test that packing flows preserves equality and sort order while reducing shuffle size."""

from __future__ import annotations

from itertools import product

from flowledger.flows.daily import long_flows
from flowledger.flows.hashes import pack_hashes, unpack_hashes
from flowledger.history.reports import merged_initial
from flowledger.operators.packing import (
    PACKED_COLUMN,
    pack_strings,
    get_packed_string,
    unpack_strings,
)
from tests.tables import sort_rows, collect_rows
from tests.volumes import (
    measure_shuffle_ratio,
    with_history_metadata,
    make_varied_totals,
)


def test_packed_strings_preserve_bytes_and_sort_order(spark):
    # Synthetic values that include control characters and invalid UTF-8.
    values = [
        None,
        b"",
        b"\0",
        b"\1",
        b"\2",
        b"\x020",
        b"\x022",
        b"a",
        b"a\0",
        b"a\1b",
        b"\xc3\xa9",
        b"\xe2",
        b"\xff",
    ]
    pairs = list(product(values, repeat=2))
    columns = ["a", "b"]
    df = spark.createDataFrame(pairs, "a binary, b binary").selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    packed_df = (
        pack_strings(df, columns)
        .distinct()
        .coalesce(1)
        .sortWithinPartitions(PACKED_COLUMN)
    )
    unpacked_df = unpack_strings(packed_df, columns).selectExpr(
        "binary(a)", "binary(b)"
    )
    assert list(map(tuple, unpacked_df.collect())) == sort_rows(pairs)
    extracted_df = packed_df.select(
        *(
            get_packed_string(columns, column).cast("binary").alias(column)
            for column in columns
        )
    )
    assert collect_rows(extracted_df) == sort_rows(pairs)


def test_packed_hashes_preserve_sort_order_with_malformed_keys(spark):
    # Synthetic digests, plus malformed keys that sort next to them.
    digests = [
        prefix.ljust(64, fill_char)
        for prefix in ("", "01", "4", "5", "59", "5a", "f")
        for fill_char in "0f"
    ]
    prefixes = {
        digest[:length] for digest in digests for length in (0, 1, 2, 3, 63, 64)
    }
    keys = {
        (prefix + suffix,)
        for prefix in prefixes
        for suffix in ("", " ", "/", ":", "A", "`", "g", "é", "\n")
    } | {(None,)}
    packed_df = pack_hashes(spark.createDataFrame(list(keys), "key string"), ["key"])
    unpacked_df = unpack_hashes(
        packed_df.coalesce(1).sortWithinPartitions("key"), ["key"]
    )
    assert list(map(tuple, unpacked_df.collect())) == sort_rows(keys)


def test_merged_initial_reduces_shuffle_size_for_long_flows(spark):
    merged_df = with_history_metadata(long_flows(make_varied_totals(spark)))
    assert (
        measure_shuffle_ratio(merged_initial(merged_df).collect, merged_df, "row_key")
        < 0.65
    )
