"""The common transaction schema shared by all ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Attributes recorded for both a transaction's own account (`src`) and its counterparty (`dst`).
PARTY_ATTRIBUTES = (
    "account_number",
    "bsb_number",
    "portfolio",
    "product_group",
    "product_code",
    "sub_product_code",
    "marketing_code",
    "term",
)
SRC_COLUMNS = tuple(f"src_{attribute}" for attribute in PARTY_ATTRIBUTES)
DST_COLUMNS = tuple(f"dst_{attribute}" for attribute in PARTY_ATTRIBUTES)
HEADER_COLUMNS = tuple(
    f"transaction_{attribute}"
    for attribute in ("datetime", "id", "puid", "src", "type", "status")
)

TRANSACTION_COLUMNS = (
    *HEADER_COLUMNS,
    *SRC_COLUMNS,
    *DST_COLUMNS,
    "transaction_amount",
)
LEG_COLUMNS = (
    *HEADER_COLUMNS,
    *SRC_COLUMNS,
    "dst_account_number",
    "dst_bsb_number",
    "transaction_amount",
)

# An extra Boolean column outside the common schema: the owner flag if already resolved upstream, otherwise null.
KNOWN_OWNER_FLAG_COLUMN = "_known_owner_flag"


def to_transaction_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project to the common schema plus any `extra_columns`, filling missing schema columns with nulls."""
    existing_columns = set(df.columns)
    select_exprs = (
        name if name in existing_columns else f"STRING(NULL) AS {name}"
        for name in TRANSACTION_COLUMNS
    )
    return df.selectExpr(*select_exprs, *extra_columns)
