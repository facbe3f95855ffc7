"""Filter flows in a packed representation to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from flowledger.flows.dimensions import HASHES
from flowledger.flows.hashes import pack_hashes, unpack_hashes
from flowledger.operators.packing import (
    pack_strings,
    get_string_columns,
    unpack_strings,
)


def filter_packed_flows(
    flows: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    hash_columns: Sequence[str] = HASHES,
) -> DataFrame:
    """Pack hashes and dimensions, apply `filter_fn`, then unpack. Packing preserves equality and sort order."""
    hash_columns = [name for name in hash_columns if name in flows.columns]
    string_columns = get_string_columns(flows, but=hash_columns)
    # Only adjacent columns can be packed together without changing the sort order of whole rows.
    groups = (
        list(names)
        for is_str, names in groupby(flows.columns, lambda name: name in string_columns)
        if is_str
    )
    to_pack = max(groups, key=len, default=[])
    packed = pack_hashes(flows, hash_columns)
    filtered = (
        unpack_strings(filter_fn(pack_strings(packed, to_pack)), to_pack)
        if to_pack
        else filter_fn(packed)
    )
    return unpack_hashes(filtered, hash_columns).select(*flows.columns)
