"""Reference SQL for the history jobs, written for DuckDB with its time zone set to UTC."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from flowledger.flows.sql import (
    LONG_COLUMNS,
    SNAPSHOT_COLUMNS,
    WIDE_COLUMNS,
    build_enriched_sql,
    long_flows_of,
    build_snapshot_sql,
    wide_flows_of,
)

RUN_DAYS = ("2024-04-28", "2024-05-28", "2024-06-28")


def midnight_literal(day: str) -> str:
    """Return the timestamp literal for the start of a UTC day."""
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def build_ranked_versions_sql(
    table: str, columns: Sequence[str] = (*SNAPSHOT_COLUMNS, "_deleted_flg")
) -> str:
    """Build a query that ranks the versions of each key (`place`) and flags the latest (`is_last`)."""
    order_by = ", ".join(
        f"{name} NULLS FIRST" for name in ("_insert_time", "hash_diff", *columns)
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY {order_by}) AS place,
           place = count(*) OVER (PARTITION BY row_key) AS is_last
    FROM {table}
    """


def _build_report_select_list(columns: Sequence[str]) -> str:
    label_prefixes = ("src_", "dst_", "transaction_type", "all_retail")
    return ", ".join(
        (
            f"coalesce({name}, 'N/A') AS {name}"
            if name.startswith(label_prefixes)
            else name
        )
        for name in columns
    )


def build_merged_report_sql(table: str, columns: Sequence[str], predicate: str) -> str:
    """Build the report query for the versions of a merged table that satisfy `predicate`."""
    return f"SELECT {_build_report_select_list(columns)} FROM ({build_ranked_versions_sql(table, columns)}) WHERE {predicate}"


def build_current_report_sql(log_table: str) -> str:
    """Build a query for the live flows in a change log."""
    return f"SELECT {_build_report_select_list(SNAPSHOT_COLUMNS)} FROM ({build_ranked_versions_sql(log_table)}) WHERE is_last AND _deleted_flg = 0"


def build_initial_report_sql(log_table: str) -> str:
    """Build a query for the never-deleted flows in a change log, as first published."""
    return f"""
    SELECT {_build_report_select_list(SNAPSHOT_COLUMNS)}
    FROM ({build_ranked_versions_sql(log_table)}) ANTI JOIN (FROM {log_table} WHERE _deleted_flg = 1) USING (row_key)
    WHERE place = 1 AND _deleted_flg = 0 AND _insert_time > {midnight_literal("1900-01-01")}
    """


def _build_log_run_ctes(run_number: int, day: str) -> str:
    snapshot_table = f"snapshot_{run_number}"
    log_table = f"log_{run_number}"
    insert_time_expr = f"{midnight_literal(day)} AS _insert_time"
    snapshot_cte = (
        f"{snapshot_table} AS ({build_snapshot_sql(f'FROM enriched_{run_number}')})"
    )
    if run_number == 1:
        return f"{snapshot_cte}, {log_table} AS (SELECT *, 0 AS _deleted_flg, {insert_time_expr} FROM {snapshot_table})"
    return f"""{snapshot_cte},
    live_{run_number} AS (
        SELECT * EXCLUDE (place, is_last, _deleted_flg, _insert_time)
        FROM ({build_ranked_versions_sql(f"log_{run_number - 1}")})
        WHERE is_last AND _deleted_flg = 0
    ), {log_table} AS (
        FROM log_{run_number - 1}
        UNION ALL
        SELECT *, 1, {insert_time_expr} FROM live_{run_number} ANTI JOIN {snapshot_table} USING (transaction_date, row_key)
        UNION ALL
        SELECT fresh.*, 0, {insert_time_expr}
        FROM {snapshot_table} fresh LEFT JOIN live_{run_number} live USING (transaction_date, row_key)
        WHERE live.row_key IS NULL OR live.hash_diff <> fresh.hash_diff
    )"""


def _build_merge_run_ctes(
    table: str, build_flows_sql: Callable[[str], str], run_number: int, day: str
) -> str:
    flows_table = f"{table}_flows_{run_number}"
    retained_sql = (
        f"UNION ALL FROM {table}_{run_number - 1} ANTI JOIN {flows_table} USING (row_key, hash_diff)"
        if run_number > 1
        else ""
    )
    return f"""
    {flows_table} AS ({build_flows_sql(f"FROM enriched_{run_number}")}),
    {table}_{run_number} AS (SELECT *, {midnight_literal(day)} AS _insert_time, {midnight_literal(day)} AS _update_time FROM {flows_table} {retained_sql})
    """


def build_warehouse_ctes(
    days: Sequence[str],
    replayed: bool = True,
    tables: Sequence[str] = ("log", "long", "wide"),
) -> str:
    """Build a WITH clause defining `snapshot_n`, `log_n`, `long_n` and `wide_n`, the tables after the n-th run."""
    ctes = []
    for run_number, day in enumerate(days, 1):
        ctes_by_table = {
            "log": _build_log_run_ctes(run_number, day),
            "long": _build_merge_run_ctes("long", long_flows_of, run_number, day),
            "wide": _build_merge_run_ctes("wide", wide_flows_of, run_number, day),
        }
        ctes += [
            f"enriched_{run_number} AS MATERIALIZED ({build_enriched_sql(day, replayed)})",
            *(ctes_by_table[name] for name in tables),
        ]
    return f"WITH {', '.join(ctes)}"


_LONG_RUN_CTES = build_warehouse_ctes(RUN_DAYS, tables=["long"])
_WIDE_RUN_CTES = build_warehouse_ctes(RUN_DAYS, tables=["wide"])

FLOW_CHANGE_LOG_APPEND_SQL = (
    f"{build_warehouse_ctes(RUN_DAYS, tables=['log'])} SELECT * FROM log_3"
)
FLOW_LONG_MERGE_SQL = f"{_LONG_RUN_CTES} SELECT * FROM long_3"
FLOW_WIDE_MERGE_SQL = f"{_WIDE_RUN_CTES} SELECT * FROM wide_3"
FLOW_LONG_CURRENT_REPORT_SQL = (
    f"{_LONG_RUN_CTES} {build_merged_report_sql('long_3', LONG_COLUMNS, 'is_last')}"
)
FLOW_LONG_INITIAL_REPORT_SQL = (
    f"{_LONG_RUN_CTES} {build_merged_report_sql('long_3', LONG_COLUMNS, 'place = 1')}"
)
FLOW_WIDE_CURRENT_REPORT_SQL = (
    f"{_WIDE_RUN_CTES} {build_merged_report_sql('wide_3', WIDE_COLUMNS, 'is_last')}"
)
FLOW_WIDE_INITIAL_REPORT_SQL = (
    f"{_WIDE_RUN_CTES} {build_merged_report_sql('wide_3', WIDE_COLUMNS, 'place = 1')}"
)

VERSIONS_CTE = f"versions AS MATERIALIZED ({build_ranked_versions_sql('flow_log')})"

FLOW_LOG_CURRENT_REPORT_SQL = build_current_report_sql("flow_log")
FLOW_LOG_INITIAL_REPORT_SQL = build_initial_report_sql("flow_log")

FLOW_LOG_HISTORY_REPORT_SQL = f"""
WITH {VERSIONS_CTE}
SELECT row_key AS _id, _insert_time AS _eff_from,
       lead(_insert_time - to_microseconds(1)) OVER (PARTITION BY row_key ORDER BY place) AS _eff_to,
       _deleted_flg, {_build_report_select_list(LONG_COLUMNS)}
FROM versions
"""

FLOW_LOG_INITIAL_SINCE_DELETE_SQL = f"""
WITH {VERSIONS_CTE}
SELECT row_key, _insert_time AS live_since, count(*) FILTER (_deleted_flg <> 0) OVER flow AS times_deleted,
       transaction_date, flow_direction, src_portfolio, dst_portfolio, transaction_amount, transaction_count
FROM versions
WINDOW flow AS (PARTITION BY row_key)
QUALIFY place = 1 + max(if(_deleted_flg <> 0, place, 0)) OVER flow
"""

FLOW_LOG_AS_OF_TOTALS_SQL = f"""
WITH {VERSIONS_CTE}, counted AS (
    FROM versions
    JOIN generate_series({midnight_literal("2023-10-01")}, {midnight_literal("2024-02-01")}, INTERVAL 1 MONTH) moments(as_of)
      ON _insert_time <= as_of
    QUALIFY place = max(place) OVER (PARTITION BY as_of, row_key)
)
SELECT as_of, transaction_date, src_portfolio, flow_direction, count(*) AS flow_count,
       sum(transaction_amount) AS transaction_amount, sum(transaction_count)::BIGINT AS transaction_count
FROM counted
WHERE _deleted_flg = 0
GROUP BY ALL
"""

FLOW_RESTATEMENTS_SQL = f"""
WITH {VERSIONS_CTE},
original AS (FROM versions WHERE _deleted_flg = 0 QUALIFY place = min(place) OVER (PARTITION BY row_key))
SELECT original.transaction_date, original.src_portfolio, original.flow_direction, count(*) AS flow_count,
       count(*) FILTER (
           newest._deleted_flg = 0
           AND (newest.transaction_amount IS DISTINCT FROM original.transaction_amount
                OR newest.transaction_count <> original.transaction_count)
       ) AS restated_count,
       count(*) FILTER (newest._deleted_flg <> 0) AS withdrawn_count,
       coalesce(sum(original.transaction_amount), 0) AS original_amount,
       coalesce(sum(newest.transaction_amount) FILTER (newest._deleted_flg = 0), 0) AS current_amount,
       max(newest._insert_time) AS last_change
FROM original JOIN versions newest ON newest.row_key IS NOT DISTINCT FROM original.row_key AND newest.is_last
GROUP BY ALL
"""

FLOW_LOG_RUN_SUMMARY_SQL = f"""
WITH {VERSIONS_CTE}, counted AS (
    SELECT *, lag(_deleted_flg) OVER flow AS was_deleted, lead(_insert_time) OVER flow AS replaced_at
    FROM (FROM versions QUALIFY place = max(place) OVER (PARTITION BY row_key, _insert_time))
    WINDOW flow AS (PARTITION BY row_key ORDER BY place)
), runs AS (
    SELECT _insert_time AS run_time,
           count(*) FILTER (_deleted_flg = 0 AND was_deleted IS NULL) AS new_count,
           count(*) FILTER (_deleted_flg = 0 AND was_deleted = 0) AS updated_count,
           count(*) FILTER (_deleted_flg = 0 AND was_deleted <> 0) AS revived_count,
           count(*) FILTER (_deleted_flg <> 0) AS deleted_count
    FROM counted
    GROUP BY ALL
), states AS (
    SELECT runs.*, count(live.place) AS live_count, coalesce(sum(live.transaction_amount), 0) AS live_amount
    FROM runs LEFT JOIN (FROM counted WHERE _deleted_flg = 0) live
      ON live._insert_time <= run_time AND coalesce(live.replaced_at, 'infinity') > run_time
    GROUP BY ALL
)
SELECT *, live_amount - lag(live_amount, 1, 0) OVER (ORDER BY run_time) AS amount_change FROM states
"""

_LOG_SELECT_LIST = ", ".join(["hash_diff", *SNAPSHOT_COLUMNS])

FLOW_LOG_ROLLBACK_SQL = f"""
WITH {VERSIONS_CTE}, wanted AS (
    SELECT row_key, {_LOG_SELECT_LIST} FROM versions
    WHERE _insert_time <= {midnight_literal("2023-12-15")}
    QUALIFY place = max(place) OVER (PARTITION BY row_key) AND _deleted_flg = 0
), present AS (
    SELECT row_key, {_LOG_SELECT_LIST} FROM versions WHERE is_last AND _deleted_flg = 0
)
SELECT *, (SELECT max(_insert_time) + INTERVAL 1 SECOND FROM flow_log) AS _insert_time
FROM (
    SELECT *, 1 AS _deleted_flg FROM present ANTI JOIN wanted USING (row_key)
    UNION ALL
    SELECT *, 0 FROM (FROM wanted EXCEPT FROM present)
)
WHERE row_key IS NOT NULL
"""

FLOW_LOG_COMPACTION_SQL = f"""
WITH {VERSIONS_CTE}
SELECT * EXCLUDE (place, is_last)
FROM versions
QUALIFY _insert_time > {midnight_literal("2023-12-01")}
     OR _deleted_flg = 0
    AND place = max(place) FILTER (_insert_time <= {midnight_literal("2023-12-01")}) OVER (PARTITION BY row_key)
"""


def build_latest_records_sql(feed_table: str) -> str:
    """Build a query for the latest record per key in a change feed."""
    sort_columns = "last_updated_date loaded_at transaction_date account_number transaction_type transaction_status"
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in (*sort_columns.split(), "transaction_amount", "channel")
    )
    return f"SELECT DISTINCT ON (key_hash) * FROM {feed_table} ORDER BY {order_by}"


def build_upserted_transactions_sql(
    missing_columns: Sequence[str | None] = (None, None, None)
) -> str:
    """Build a query for the table after the three upsert runs. Each run's source may be missing one column."""
    ctes = [
        "stored_0 AS (SELECT *, NULL::TIMESTAMP AS inserted_datetime FROM transaction_updates WHERE false)"
    ]
    for run_number, (day, missing_column) in enumerate(
        zip(RUN_DAYS, missing_columns), 1
    ):
        existing_table = f"kept_{run_number}"
        feed_table = f"seen_{run_number}"
        latest_table = f"winners_{run_number}"
        watermark = f"(SELECT max(last_updated_date) FROM {existing_table})"
        partition_filter = f"transaction_date IN (SELECT transaction_date FROM {feed_table} WHERE last_updated_date >= {watermark})"
        select_list = (
            f"* REPLACE (NULL::VARCHAR AS {missing_column})" if missing_column else "*"
        )
        ctes.append(f"""
        {existing_table} AS (SELECT {select_list} FROM stored_{run_number - 1}),
        {feed_table} AS (SELECT {select_list} FROM transaction_updates WHERE loaded_at < {midnight_literal(day)}),
        rivals_{run_number} AS (
            FROM {feed_table} WHERE {watermark} IS NULL OR {partition_filter}
            UNION ALL
            SELECT * EXCLUDE (inserted_datetime) FROM {existing_table} WHERE {partition_filter}
        ), {latest_table} AS ({build_latest_records_sql(f"rivals_{run_number}")}),
        stored_{run_number} AS MATERIALIZED (
            SELECT *, TIMESTAMP '{day}' AS inserted_datetime FROM {latest_table}
            UNION ALL
            FROM {existing_table} ANTI JOIN {latest_table} USING (transaction_date) WHERE {watermark} IS NOT NULL
        )""")
    return f"WITH {', '.join(ctes)} SELECT * FROM stored_{len(RUN_DAYS)}"


TRANSACTIONS_FULL_REFRESH_SQL = f"SELECT *, TIMESTAMP '2024-09-01' AS inserted_datetime FROM ({build_latest_records_sql('transaction_updates')})"
TRANSACTIONS_PARTITION_UPSERT_SQL = build_upserted_transactions_sql()
