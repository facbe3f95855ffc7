"""Reference SQL for the final output of each stream. Run in DuckDB with the time zone set to UTC."""

from __future__ import annotations

from flowledger.analytics.sql import INFLOW, OUTFLOW, VALID_LEGS_CTE
from flowledger.history.sql import VERSIONS_CTE, build_latest_records_sql
from flowledger.staging.sql import LEGS_SQL, build_classic_legs_sql, build_plus_legs_sql

STREAM_LEG_INGEST_SQL = f"""
SELECT DISTINCT core, transaction_id, transaction_datetime, account_number, transaction_amount, transaction_date
FROM ({LEGS_SQL})
WHERE transaction_id IS NOT NULL AND transaction_datetime IS NOT NULL
"""

STREAM_LEG_PAIRING_SQL = f"""
WITH legs AS (
    SELECT DISTINCT puid, account_number AS account, transaction_datetime AS moment, transaction_amount AS amount
    FROM ({LEGS_SQL})
    WHERE puid <> ''
)
SELECT puid AS transaction_puid, d.account AS debit_account, d.moment AS debit_time, d.amount AS debit_amount,
       c.account AS credit_account, c.moment AS credit_time, c.amount AS credit_amount
FROM legs d JOIN legs c USING (puid)
WHERE d.amount < 0 AND c.amount > 0 AND d.account <> c.account
  AND abs(epoch_us(d.moment) - epoch_us(c.moment)) <= 48 * 3600000000
"""

STREAM_PORTFOLIO_DAILY_FLOWS_SQL = f"""
SELECT transaction_datetime::DATE AS transaction_date, transaction_src, src_portfolio, src_product_group,
       if(transaction_amount >= 0, 'IN', 'OUT') AS flow_direction,
       sum(transaction_amount) AS transaction_amount, count(*) AS transaction_count
FROM (({build_classic_legs_sql("infinity")}) UNION ALL ({build_plus_legs_sql("infinity")}))
GROUP BY ALL
"""

STREAM_FLOW_CHANGE_LOG_SQL = f"""
WITH legs AS (FROM ({LEGS_SQL}) WHERE transaction_datetime IS NOT NULL),
twosomes AS (FROM legs WHERE puid <> '' QUALIFY count(*) OVER (PARTITION BY puid) = 2)
SELECT own.transaction_date, own.flow_direction, own.sub_product_code AS src_sub_product_code,
       other.sub_product_code AS dst_sub_product_code,
       sum(own.transaction_amount) AS transaction_amount, count(*) AS transaction_count
FROM legs own LEFT JOIN twosomes other ON other.puid = own.puid AND other.account_number <> own.account_number
GROUP BY ALL
"""

STREAM_TRANSACTION_UPSERT_SQL = build_latest_records_sql("transaction_updates")

STREAM_CURRENT_FLOWS_TABLE_SQL = f"""
WITH {VERSIONS_CTE} SELECT * EXCLUDE (_deleted_flg, place, is_last) FROM versions WHERE is_last AND _deleted_flg = 0
"""

STREAM_OUTFLOW_ALERTS_SQL = f"""
WITH {VALID_LEGS_CTE}
SELECT account_number, period_start, count(*) AS leg_count, {INFLOW}, {OUTFLOW}
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, transaction_datetime) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM legs
)
GROUP BY ALL
HAVING outflow - inflow >= 20000
"""
