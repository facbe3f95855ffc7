"""Reference DuckDB SQL for the flow jobs. Assumes the DuckDB time zone is set to UTC."""

from __future__ import annotations

from collections.abc import Sequence

from flowledger.staging.sql import (
    RUN_DAY,
    build_owner_flags_sql,
    build_transactions_sql,
)

_NAME_ATTRIBUTES = ("fi", "portfolio", "product_group")
_CODE_ATTRIBUTES = (
    "product_code",
    "sub_product_code",
    "marketing_code",
    "interest_rate",
    "term",
)
_TRANSACTION_TYPES = "direct_debit bpay salary transfer payment bsb_acc_num card fee payid interest payto deposit_withdrawal".split()


def _src_dst_columns(name_attrs: Sequence[str]) -> list[str]:
    return [
        f"{side}_{attribute}"
        for side in ("src", "dst")
        for attribute in (*name_attrs, *_CODE_ATTRIBUTES)
    ]


_WIDE_CONDITIONS = {
    "mfi": "all_retail_mfi_flag = 'Y'",
    **{name: f"transaction_type = '{name.upper()}'" for name in _TRANSACTION_TYPES},
    "unidentified": "transaction_type IS NULL",
}
_TYPE_FLAG_AND_MEASURES = [
    "transaction_type",
    "all_retail_mfi_flag",
    "transaction_amount",
    "transaction_count",
]
_WIDE_MEASURES = [
    "total_amount",
    *(
        f"{name}_transaction_{measure}"
        for name in _WIDE_CONDITIONS
        for measure in ("count", "amount")
    ),
]

# Output columns of each layout, following `row_key` and `hash_diff`.
SNAPSHOT_COLUMNS = [
    "transaction_date",
    "flow_direction",
    *_src_dst_columns(_NAME_ATTRIBUTES),
    *_TYPE_FLAG_AND_MEASURES,
]
LONG_COLUMNS = [
    "transaction_date",
    "flow_direction",
    *_src_dst_columns(["fi"]),
    *_TYPE_FLAG_AND_MEASURES,
]
WIDE_COLUMNS = [
    "transaction_date",
    "flow_direction",
    *_src_dst_columns(["fi"]),
    *_WIDE_MEASURES,
]


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _row_key_sql(name_attrs: Sequence[str], extra_keys: Sequence[str]) -> str:
    parts = [
        f"coalesce({trim_sql(col)}, '')"
        for col in ("flow_direction", *_src_dst_columns(name_attrs), *extra_keys)
    ]
    normalized = [
        f"upper({part})" if any(f"_{name}," in part for name in name_attrs) else part
        for part in parts
    ]
    return f"sha256(strftime(transaction_date, '%Y-%m-%d|') || concat_ws('|', {', '.join(normalized)}))"


def _hash_diff_sql(measures: Sequence[str]) -> str:
    formatted = (
        rf"regexp_replace({name}::DECIMAL(38, 9)::VARCHAR, '\.?0*$', '')"
        for name in measures
    )
    return "sha256(" + " || '|' || ".join(formatted) + ")"


ROW_KEY = _row_key_sql(_NAME_ATTRIBUTES, ["all_retail_mfi_flag", "transaction_type"])
HASH_DIFF = _hash_diff_sql(["transaction_amount", "transaction_count"])


def build_enriched_sql(run_day: str, replayed: bool = False) -> str:
    """Return SQL for a run's enriched transactions, including the source ledger and the `fully_matched` flag."""
    cleaned = ", ".join(
        f"nullif({name}, '') AS {name}" for name in _src_dst_columns(_NAME_ATTRIBUTES)
    )
    return f"""
    WITH directory AS (
        SELECT DISTINCT bsb_number, if(bsb_number = '027100', 'Harrowmere Bank (Plus)', fi_name) AS name
        FROM bsb_directory
    ), matched AS (
        SELECT t.*, own.name AS src_fi, other.name AS dst_fi, owner.all_retail_mfi_flag,
               NULL::VARCHAR AS src_interest_rate, NULL::VARCHAR AS dst_interest_rate,
               owner.account_number || own.bsb_number || other.bsb_number IS NOT NULL AS fully_matched
        FROM ({build_transactions_sql(run_day, replayed)}) t
        LEFT JOIN directory own ON own.bsb_number = t.src_bsb_number
        LEFT JOIN directory other ON other.bsb_number = t.dst_bsb_number
        LEFT JOIN ({build_owner_flags_sql(run_day)}) owner
          ON owner.account_number = t.src_account_number AND owner.product_code = t.src_product_code
         AND owner.sub_product_code = t.src_sub_product_code
    )
    SELECT transaction_datetime::DATE AS transaction_date, if(transaction_amount >= 0, 'IN', 'OUT') AS flow_direction,
           {cleaned}, transaction_type, all_retail_mfi_flag, transaction_amount, transaction_src, fully_matched
    FROM matched
    """


def _build_flows_sql(enriched: str, columns: Sequence[str], row_key: str) -> str:
    return f"""
    SELECT {row_key} AS row_key, {HASH_DIFF} AS hash_diff, *
    FROM (
        SELECT {", ".join(columns[:-2])}, sum(transaction_amount) AS transaction_amount, count(*) AS transaction_count
        FROM ({enriched})
        GROUP BY ALL
    )
    """


def build_snapshot_sql(enriched: str) -> str:
    """Return SQL that aggregates enriched transactions into snapshot flows."""
    return _build_flows_sql(enriched, SNAPSHOT_COLUMNS, ROW_KEY)


def long_flows_of(enriched: str) -> str:
    """Return SQL that aggregates enriched transactions into long flows."""
    return _build_flows_sql(
        enriched,
        LONG_COLUMNS,
        _row_key_sql(["fi"], ["all_retail_mfi_flag", "transaction_type"]),
    )


def wide_flows_of(enriched: str) -> str:
    """Return SQL that pivots enriched transactions into wide flows."""
    pivot_columns = ", ".join(
        f"count(*) FILTER ({condition}) AS {name}_transaction_count, "
        f"sum(if({condition}, transaction_amount, 0)) AS {name}_transaction_amount"
        for name, condition in _WIDE_CONDITIONS.items()
    )
    hash_inputs = [
        name.replace("interest_transaction_amount", "interest_transaction_count")
        for name in _WIDE_MEASURES
    ]
    return f"""
    SELECT {_row_key_sql(["fi"], [])} AS row_key, {_hash_diff_sql(hash_inputs)} AS hash_diff, *
    FROM (
        SELECT transaction_date, flow_direction, {", ".join(_src_dst_columns(["fi"]))},
               sum(transaction_amount) AS total_amount, {pivot_columns}
        FROM ({enriched})
        WHERE fully_matched
        GROUP BY ALL
    )
    """


ENRICHED_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (transaction_src, fully_matched) FROM ({build_enriched_sql(RUN_DAY)})"
FLOW_SNAPSHOT_REBUILD_SQL = build_snapshot_sql(build_enriched_sql(RUN_DAY))
FLOW_LONG_DAILY_SQL = long_flows_of(build_enriched_sql(RUN_DAY))
FLOW_WIDE_DAILY_SQL = wide_flows_of(build_enriched_sql(RUN_DAY))

FLOW_SNAPSHOT_BACKFILL_SQL = f"""
SELECT * FROM ({FLOW_SNAPSHOT_REBUILD_SQL})
WHERE strftime(transaction_date, '%Y-%m') = '2024-05'
UNION ALL
SELECT * FROM ({build_snapshot_sql(build_enriched_sql("2024-05-28", replayed=True))})
WHERE strftime(transaction_date, '%Y-%m') IS DISTINCT FROM '2024-05'
"""

FLOW_SNAPSHOT_LOOKBACK_SQL = f"SELECT * FROM ({FLOW_SNAPSHOT_REBUILD_SQL}) WHERE transaction_date >= DATE '2024-05-14'"
