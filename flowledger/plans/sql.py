"""Reference SQL for the warehouse job outputs, written for DuckDB with its time zone set to UTC."""

from __future__ import annotations

from flowledger.flows.sql import LONG_COLUMNS, WIDE_COLUMNS
from flowledger.history.sql import (
    RUN_DAYS,
    build_current_report_sql,
    build_initial_report_sql,
    build_merged_report_sql,
    midnight_literal,
    build_warehouse_ctes,
)
from flowledger.staging import sql as staging

_MAPS = {
    "product_classification": staging.PRODUCT_CLASSIFICATION_SQL,
    "account_cost_centre_map": staging.ACCOUNT_COST_CENTRE_MAP_SQL,
    "account_marketing_codes": staging.ACCOUNT_MARKETING_CODES_SQL,
}
_VIEWS = {
    **_MAPS,
    "deposit_transactions": staging.DEPOSIT_TRANSACTIONS_SQL,
    "term_deposit_transactions": staging.TERM_DEPOSIT_TRANSACTIONS_SQL,
    "card_transactions": staging.CARD_TRANSACTIONS_SQL,
    "all_transactions": staging.ALL_TRANSACTIONS_SQL,
    "flow_long_current_report": build_merged_report_sql(
        "long_1", LONG_COLUMNS, "is_last"
    ),
    "flow_long_initial_report": build_merged_report_sql(
        "long_1", LONG_COLUMNS, "place = 1"
    ),
    "flow_wide_current_report": build_merged_report_sql(
        "wide_1", WIDE_COLUMNS, "is_last"
    ),
    "flow_wide_initial_report": build_merged_report_sql(
        "wide_1", WIDE_COLUMNS, "place = 1"
    ),
    "flow_log_current_report": build_current_report_sql("log_1"),
    "flow_log_initial_report": build_initial_report_sql("log_1"),
    "flow_log_history_report": "FROM log_1",
}
_TABLES = {
    "flow_snapshot_rebuild": "snapshot",
    "flow_change_log_append": "log",
    "flow_long_merge": "long",
    "flow_wide_merge": "wide",
}


def _totals(model: str, group_columns_sql: str, source_sql: str) -> str:
    amount = (
        "NULL::DECIMAL(38, 9)"
        if model in _MAPS
        else "total_amount" if "wide" in model else "transaction_amount"
    )
    return f"SELECT '{model}' AS model, {group_columns_sql}, count(*) AS row_count, sum({amount}) AS total_amount FROM ({source_sql})"


FULL_BUILD_RUN_SQL = build_warehouse_ctes(
    [staging.RUN_DAY], replayed=False
) + " UNION ALL ".join(
    [
        *(
            _totals(model, "'table' AS kind", f"FROM {table}_1")
            for model, table in _TABLES.items()
        ),
        *(
            _totals(model, "'view' AS kind", view_sql)
            for model, view_sql in _VIEWS.items()
        ),
    ]
)


def _totals_by_run_and_day_sql(model: str, table: str) -> str:
    run_time = midnight_literal(RUN_DAYS[-1]) if table == "snapshot" else "_insert_time"
    return (
        _totals(model, f"{run_time} AS run_time, transaction_date", f"FROM {table}_3")
        + " GROUP BY ALL"
    )


INCREMENTAL_RUNS_RESTART_SQL = build_warehouse_ctes(RUN_DAYS) + " UNION ALL ".join(
    _totals_by_run_and_day_sql(model, table) for model, table in _TABLES.items()
)


def _selected_totals_by_day_sql(model: str, table: str) -> str:
    run_count = 2 if table in ("snapshot", "wide") else 1
    return (
        _totals(
            model,
            f"transaction_date, {midnight_literal(RUN_DAYS[run_count])} AS last_run",
            f"FROM {table}_{run_count}",
        )
        + " GROUP BY ALL"
    )


SELECTED_MODEL_RUN_SQL = build_warehouse_ctes(RUN_DAYS[1:]) + " UNION ALL ".join(
    _selected_totals_by_day_sql(model, table) for model, table in _TABLES.items()
)
