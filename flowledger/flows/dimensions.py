"""Dimension columns of the three flow tables, from finest to coarsest grain."""

from __future__ import annotations

from flowledger.sources.schemas import FLOW_SIDE_COLUMNS

DAY_AND_DIRECTION = ("transaction_date", "flow_direction")
TYPE_AND_FLAG = ("transaction_type", "all_retail_mfi_flag")
PORTFOLIO_LABELS = tuple(
    name
    for name in FLOW_SIDE_COLUMNS
    if name.endswith(("_portfolio", "_product_group"))
)

SNAPSHOT_DIMENSIONS = (*DAY_AND_DIRECTION, *FLOW_SIDE_COLUMNS, *TYPE_AND_FLAG)
LONG_DIMENSIONS = tuple(
    name for name in SNAPSHOT_DIMENSIONS if name not in PORTFOLIO_LABELS
)
WIDE_DIMENSIONS = tuple(name for name in LONG_DIMENSIONS if name not in TYPE_AND_FLAG)

HASHES = ("row_key", "hash_diff")
MEASURES = ("transaction_amount", "transaction_count")
