"""DuckDB reference queries for the data quality jobs. The DuckDB time zone must be set to UTC."""

from __future__ import annotations

from flowledger.analytics.sql import INFLOW, OUTFLOW
from flowledger.flows.sql import (
    FLOW_SNAPSHOT_REBUILD_SQL,
    HASH_DIFF,
    LONG_COLUMNS,
    ROW_KEY,
    build_enriched_sql,
)
from flowledger.history.sql import (
    RUN_DAYS,
    VERSIONS_CTE,
    build_current_report_sql,
    build_merged_report_sql,
    build_warehouse_ctes,
)
from flowledger.staging.sql import (
    ACCOUNT_COST_CENTRE_MAP_SQL,
    ALL_TRANSACTIONS_SQL,
    CURRENT_TERM_POSTINGS_SQL,
    LEGS_SQL,
    POSTED_CARDS_SQL,
    RUN_DAY,
    build_classic_legs_sql,
    build_pairing_ctes,
    build_plus_legs_sql,
)


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, sum(copies)::BIGINT AS row_count,
           coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(copies) FILTER (cell = ''), 0)::BIGINT AS empty_count,
           count(cell) AS distinct_count, coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM (
        SELECT column_name, cell, count(*) AS copies
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
        GROUP BY ALL
    )
    GROUP BY ALL
    """


POSTING_SOURCES_PROFILE_SQL = " UNION ALL ".join(
    map(_profile_sql, ("deposit_legs", "td_postings", "card_postings"))
)

DEPOSIT_LEGS_QUARANTINE_SQL = """
WITH screened AS (
    SELECT core, transaction_id, loaded_at,
           CASE WHEN core NOT IN ('classic', 'plus') THEN 'unknown_core'
                WHEN coalesce(transaction_id, '') = '' THEN 'missing_id'
                WHEN transaction_datetime IS NULL THEN 'missing_time'
                WHEN coalesce(account_number, '') = '' THEN 'missing_account'
                WHEN NOT regexp_full_match(coalesce(account_bsb, ''), '[0-9]{6}') THEN 'bad_bsb'
                WHEN transaction_amount IS NULL THEN 'missing_amount' END AS fault
    FROM deposit_legs
)
SELECT core, transaction_id, loaded_at, coalesce(fault, 'duplicate') AS reason
FROM screened
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY fault, core, transaction_id ORDER BY loaded_at DESC) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH legs AS (
    SELECT core, transaction_datetime::DATE AS transaction_date, min(loaded_at)::DATE AS arrival_date
    FROM deposit_legs
    WHERE transaction_id IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY core, transaction_id, transaction_datetime
), arrivals AS (
    SELECT core, transaction_date, (arrival_date - transaction_date)::INT AS days_late, count(*) AS leg_count
    FROM legs
    GROUP BY ALL
)
SELECT *, (sum(leg_count) OVER (PARTITION BY core, transaction_date ORDER BY days_late))::BIGINT AS arrived_count,
       arrived_count / sum(leg_count) OVER (PARTITION BY core, transaction_date) AS arrived_share
FROM arrivals
"""

CARD_FEED_GAPS_SQL = """
WITH delivered AS (SELECT feed, rec_eff_from_ts::DATE AS day, count(*) AS postings FROM card_postings GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM delivered),
missed AS (
    SELECT feed, day, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS stretch
    FROM (SELECT unnest(range(1, 13))::INT AS feed, day FROM calendar) ANTI JOIN delivered USING (feed, day)
), gaps AS (
    SELECT feed, min(day) AS gap_from, max(day) AS gap_to, count(*)::INT AS missed_days
    FROM missed
    GROUP BY feed, stretch
)
SELECT gaps.*, coalesce(postings, 0) AS rows_after
FROM gaps LEFT JOIN delivered ON delivered.feed = gaps.feed AND delivered.day = gaps.gap_to + 1
"""

PAYMENT_LEG_EXCEPTIONS_SQL = f"""
WITH legs AS (
    SELECT *, counterparty IN (SELECT account_number FROM deposit_accounts) AS internal,
           count(transaction_id) OVER (PARTITION BY puid, core, transaction_id) AS namesakes
    FROM ({LEGS_SQL})
    WHERE puid <> ''
)
SELECT puid AS transaction_puid,
       CASE WHEN count(*) = 1 THEN 'single_leg'
            WHEN max(namesakes) > 1 THEN 'repeated_leg'
            WHEN count(DISTINCT account_number) < 2 THEN 'one_account'
            WHEN sum(transaction_amount) <> 0 THEN 'unbalanced' END AS problem,
       count(*) AS leg_count, coalesce(sum(transaction_amount), 0) AS net_amount,
       min(transaction_datetime) AS first_time
FROM legs
GROUP BY puid
HAVING bool_or(internal) AND problem IS NOT NULL
"""

UNKEYED_LEG_MATCHING_SQL = f"""
WITH legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line
    FROM (
        SELECT DISTINCT core, transaction_id, account_number, counterparty, transaction_datetime, transaction_amount
        FROM ({LEGS_SQL})
        WHERE concat(transfer_puid, payment_puid, bpay_puid) = '' AND transaction_id IS NOT NULL
    )
)
SELECT d.core AS debit_core, d.transaction_id AS debit_id, d.account_number AS debit_account,
       d.transaction_datetime AS debit_time, c.core AS credit_core, c.transaction_id AS credit_id,
       c.account_number AS credit_account, c.transaction_datetime AS credit_time, c.transaction_amount AS amount
FROM legs d JOIN legs c
  ON d.counterparty = c.account_number AND c.counterparty = d.account_number
 AND -d.transaction_amount = c.transaction_amount
WHERE d.transaction_amount < 0 AND d.account_number <> c.account_number
  AND abs(epoch_us(d.transaction_datetime) - epoch_us(c.transaction_datetime)) <= 48 * 3600000000
QUALIFY count(*) OVER (PARTITION BY d.line) = 1 AND count(*) OVER (PARTITION BY c.line) = 1
"""

PAIRING_LOSS_REPORT_SQL = f"""
{build_pairing_ctes(RUN_DAY)}, alone AS (
    SELECT *, CASE
        WHEN transaction_src || ':' || transaction_id IN (SELECT transaction_src || ':' || transaction_id FROM paired)
            THEN 'id_of_paired_leg'
        WHEN transaction_id IS NULL AND EXISTS (FROM paired) THEN 'missing_id'
        WHEN EXISTS (FROM paired WHERE paired.transaction_id IS NULL) THEN 'paired_leg_without_id'
    END AS reason
    FROM legs ANTI JOIN paired itself USING (transaction_puid, src_account_number)
)
SELECT transaction_src, transaction_datetime::DATE AS transaction_date, reason, count(*) AS leg_count,
       {INFLOW}, {OUTFLOW}
FROM alone
WHERE reason IS NOT NULL
GROUP BY ALL
"""

_DUPLICATE_KEY_COLUMNS = (
    "leg.core, leg.line, leg.account_number, leg.transaction_amount"
)

LABEL_FANOUT_REPORT_SQL = f"""
WITH legs AS (
    SELECT *, count(*) AS copies
    FROM (({build_classic_legs_sql(RUN_DAY, columns=_DUPLICATE_KEY_COLUMNS)}) UNION ALL ({build_plus_legs_sql(RUN_DAY, columns=_DUPLICATE_KEY_COLUMNS)}))
    GROUP BY ALL
)
SELECT core, account_number, count(*) AS leg_count, count(*) FILTER (copies > 1) AS multiplied_count,
       max(copies) AS max_copies, sum(copies - 1)::BIGINT AS extra_rows,
       sum((copies - 1) * coalesce(abs(transaction_amount), 0)) AS extra_amount
FROM legs
GROUP BY ALL
HAVING max_copies > 1
"""

LOOKUP_COVERAGE_REPORT_SQL = f"""
SELECT transaction_src, src_product_code, src_sub_product_code, count(*) AS row_count,
       count(*) - count(src_portfolio) AS no_portfolio_count,
       coalesce(sum(abs(transaction_amount)) FILTER (src_portfolio IS NULL), 0) AS no_portfolio_amount,
       count(DISTINCT src_account_number) FILTER (src_portfolio IS NULL) AS no_portfolio_accounts,
       count(src_portfolio) FILTER (src_product_group IS NULL) AS no_group_count,
       count(src_bsb_number) FILTER (src_bsb_number NOT IN (SELECT bsb_number FROM bsb_directory))
           AS unknown_src_bsb_count,
       count(dst_bsb_number) FILTER (dst_bsb_number NOT IN (SELECT bsb_number FROM bsb_directory))
           AS unknown_dst_bsb_count
FROM ({ALL_TRANSACTIONS_SQL})
GROUP BY transaction_src, src_product_code, src_sub_product_code
"""

COST_CENTRE_OVERLAPS_SQL = f"""
WITH spans AS (FROM ({ACCOUNT_COST_CENTRE_MAP_SQL}) WHERE COLUMNS(*) IS NOT NULL)
SELECT account_number, bsb, acc_type, sub_product_code, a.cost_centre AS cost_centre_a, b.cost_centre AS cost_centre_b,
       greatest(a.effective_from_datetime, b.effective_from_datetime) AS overlap_from,
       least(a.effective_to_datetime, b.effective_to_datetime) AS overlap_to
FROM spans a JOIN spans b USING (account_number, bsb, acc_type, sub_product_code)
WHERE a.cost_centre < b.cost_centre AND overlap_from <= overlap_to
"""

FLOW_KEY_COLLISIONS_SQL = f"""
SELECT row_key, transaction_date, flow_direction, count(*) AS flow_count, count(DISTINCT hash_diff) AS hash_count,
       sum(transaction_amount) AS transaction_amount, sum(transaction_count)::BIGINT AS transaction_count
FROM ({FLOW_SNAPSHOT_REBUILD_SQL})
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING flow_count > 1
"""

FLOW_LOG_INTEGRITY_AUDIT_SQL = f"""
WITH {VERSIONS_CTE}, compared AS (
    SELECT *, lag(_insert_time) OVER flow AS time_before, lag(_deleted_flg, 1, 1) OVER flow = 0 AS live_before,
           lag(hash_diff) OVER flow AS hash_before
    FROM versions
    WINDOW flow AS (PARTITION BY row_key ORDER BY place)
), findings AS (
    SELECT row_key, _insert_time, unnest(if(row_key IS NULL, ['null_key'], [
        if(row_key IS DISTINCT FROM {ROW_KEY}, 'wrong_row_key', NULL),
        if(hash_diff IS DISTINCT FROM {HASH_DIFF}, 'wrong_hash_diff', NULL),
        if(time_before = _insert_time, 'tied_version', NULL),
        if(_deleted_flg <> 0 AND NOT live_before, 'orphan_tombstone', NULL),
        if(_deleted_flg = 0 AND live_before AND time_before < _insert_time AND hash_before = hash_diff,
           'unchanged_version', NULL)
    ])) AS problem
    FROM compared
)
SELECT row_key, problem, count(*) AS row_count, min(_insert_time) AS first_seen
FROM findings
WHERE problem IS NOT NULL
GROUP BY ALL
"""


def _stage_totals_sql(stage: str) -> str:
    return (
        f"count(*) FILTER (stage = '{stage}') AS {stage}_count, "
        f"coalesce(sum(amount) FILTER (stage = '{stage}'), 0) AS {stage}_amount"
    )


SOURCE_TO_FLOW_RECONCILIATION_SQL = f"""
WITH stages(stage, transaction_src, transaction_date, amount) AS (
    SELECT 'source', core, transaction_date, transaction_amount FROM ({LEGS_SQL})
    WHERE core IN ('classic', 'plus') AND transaction_date < DATE '{RUN_DAY}'
    UNION ALL SELECT 'source', 'Term Deposit', posted_at::DATE, signed_amount FROM ({CURRENT_TERM_POSTINGS_SQL})
    UNION ALL SELECT 'source', 'Consumer_Cards', rec_eff_from_ts::DATE, signed_amount FROM ({POSTED_CARDS_SQL})
    UNION ALL SELECT 'staged', transaction_src, transaction_datetime::DATE, transaction_amount
    FROM ({ALL_TRANSACTIONS_SQL})
    UNION ALL SELECT 'enriched', transaction_src, transaction_date, transaction_amount FROM ({build_enriched_sql(RUN_DAY)})
)
SELECT *, (source_count, source_amount) = (staged_count, staged_amount)
      AND (source_count, source_amount) = (enriched_count, enriched_amount) AS balanced
FROM (
    SELECT transaction_src, transaction_date, {", ".join(map(_stage_totals_sql, ("source", "staged", "enriched")))}
    FROM stages
    GROUP BY ALL
)
"""


def _origin_totals_sql(origin: str) -> str:
    return (
        f"coalesce(sum(transaction_amount) FILTER (origin = '{origin}'), 0) AS {origin}_amount, "
        f"coalesce(sum(transaction_count) FILTER (origin = '{origin}'), 0)::BIGINT AS {origin}_count"
    )


FLOW_HISTORY_RECONCILIATION_SQL = f"""
{build_warehouse_ctes(RUN_DAYS, tables=["log", "long"])}, reported AS (
    SELECT 'snapshot' AS origin, * FROM snapshot_3
    UNION ALL BY NAME SELECT 'merged' AS origin, * FROM ({build_merged_report_sql("long_3", LONG_COLUMNS, "is_last")})
    UNION ALL BY NAME SELECT 'logged' AS origin, * FROM ({build_current_report_sql("log_3")})
)
SELECT *, (merged_amount, merged_count) = (snapshot_amount, snapshot_count) AS merged_agrees,
       (logged_amount, logged_count) = (snapshot_amount, snapshot_count) AS logged_agrees
FROM (
    SELECT transaction_date, flow_direction, {", ".join(map(_origin_totals_sql, ("snapshot", "merged", "logged")))}
    FROM reported
    GROUP BY ALL
)
"""
