"""Reference DuckDB SQL for the analytics jobs. Assumes the DuckDB time zone is set to UTC."""

from __future__ import annotations

from flowledger.flows.sql import ENRICHED_TRANSACTIONS_SQL, trim_sql
from flowledger.staging.sql import (
    ALL_TRANSACTIONS_SQL,
    CURRENT_TERM_POSTINGS_SQL,
    DEPOSIT_TRANSACTIONS_SQL,
    LEGS_SQL,
    RUN_DAY,
    build_pairing_ctes,
)

INFLOW = "sum(greatest(transaction_amount, 0)) AS inflow"
OUTFLOW = "sum(greatest(-transaction_amount, 0)) AS outflow"

OWNERS_CTE = """
owners AS (
    SELECT DISTINCT account_number, ocv_id FROM account_owners WHERE legal_owner_indicator = 'Y' AND ocv_id IS NOT NULL
)
"""
VALID_LEGS_CTE = f"""
legs AS (
    FROM ({LEGS_SQL})
    WHERE account_number IS NOT NULL AND transaction_datetime IS NOT NULL AND transaction_amount IS NOT NULL
)
"""

PORTFOLIO_FLOW_MATRIX_SQL = f"""
SELECT *, outflow / sum(outflow) OVER (PARTITION BY month_start, src_portfolio) AS outflow_share
FROM (
    SELECT date_trunc('month', transaction_datetime)::DATE AS month_start,
           coalesce(src_portfolio, 'N/A') AS src_portfolio, coalesce(dst_portfolio, 'N/A') AS dst_portfolio,
           count(*) AS transaction_count, count(DISTINCT src_account_number) AS account_count, {OUTFLOW}
    FROM ({DEPOSIT_TRANSACTIONS_SQL})
    WHERE transaction_amount < 0
    GROUP BY ALL
)
"""

INSTITUTION_NET_OUTFLOW_RANKING_SQL = f"""
WITH totals AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, src_portfolio,
           upper({trim_sql("dst_fi")}) AS institution, {INFLOW}, {OUTFLOW}, -sum(transaction_amount) AS net_outflow
    FROM ({ENRICHED_TRANSACTIONS_SQL})
    WHERE transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, src_portfolio,
       (row_number() OVER (PARTITION BY month_start, src_portfolio ORDER BY net_outflow DESC, institution))::INT
           AS place,
       institution, inflow, outflow, net_outflow
FROM totals
WHERE institution <> '' AND institution NOT LIKE 'HARROWMERE BANK%'
QUALIFY place <= 10
"""

PORTFOLIO_FLOW_SUBTOTALS_SQL = f"""
SELECT (3 - grouping(month_start) - grouping(portfolio) - grouping(product_group))::INT AS depth,
       month_start, portfolio, product_group, count(*) AS transaction_count,
       count(DISTINCT src_account_number) AS account_count, {INFLOW}, {OUTFLOW}, inflow - outflow AS net_flow
FROM (
    SELECT *, date_trunc('month', transaction_datetime)::DATE AS month_start,
           coalesce(src_portfolio, 'N/A') AS portfolio, coalesce(src_product_group, 'N/A') AS product_group
    FROM ({ALL_TRANSACTIONS_SQL})
    WHERE transaction_datetime IS NOT NULL
)
GROUP BY ROLLUP (month_start, portfolio, product_group)
HAVING count(*) > 0
"""

PORTFOLIO_RUNNING_POSITION_SQL = f"""
WITH daily AS MATERIALIZED (
    SELECT coalesce(src_portfolio, 'N/A') AS portfolio, transaction_datetime::DATE AS day,
           sum(transaction_amount) AS amount
    FROM ({ALL_TRANSACTIONS_SQL})
    WHERE transaction_datetime IS NOT NULL AND transaction_amount IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT portfolio,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM daily))::DATE AS transaction_date
    FROM (SELECT DISTINCT portfolio FROM daily)
)
SELECT portfolio, transaction_date, sum(if(day = transaction_date, amount, 0)) AS net_flow,
       sum(if(transaction_date - day BETWEEN 0 AND 6, amount, 0)) AS trailing_week_flow,
       sum(if(day <= transaction_date, amount, 0)) AS cumulative_flow
FROM calendar JOIN daily USING (portfolio)
GROUP BY ALL
"""

PORTFOLIO_FUNDING_CONCENTRATION_SQL = f"""
WITH accounts AS (
    SELECT date_trunc('month', transaction_datetime)::DATE AS month_start, coalesce(src_portfolio, 'N/A') AS portfolio,
           src_account_number, sum(transaction_amount) AS received
    FROM ({ALL_TRANSACTIONS_SQL})
    WHERE transaction_datetime IS NOT NULL AND src_account_number IS NOT NULL AND transaction_amount > 0
    GROUP BY ALL
)
SELECT month_start, portfolio, count(*) AS account_count, sum(received) AS inflow, max(share) AS largest_share,
       1 / sum(share * share) AS effective_accounts
FROM (SELECT *, received / sum(received) OVER (PARTITION BY month_start, portfolio) AS share FROM accounts)
GROUP BY ALL
"""

COST_CENTRE_PERIODS_SQL = """
WITH versions AS (
    SELECT *, row_number() OVER account AS line,
           max(src_eff_to_dttm) OVER (account ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM (SELECT DISTINCT * FROM account_versions WHERE src_eff_from_dttm <= src_eff_to_dttm)
    WINDOW account AS (PARTITION BY account_key, acc_type, cost_centre ORDER BY src_eff_from_dttm)
), periods AS (
    SELECT *, count(*) FILTER (src_eff_from_dttm > reach + INTERVAL 1 SECOND)
                  OVER (PARTITION BY account_key, acc_type, cost_centre ORDER BY line) AS period
    FROM versions
)
SELECT account_key, acc_type, cost_centre, min(src_eff_from_dttm) AS period_from, max(src_eff_to_dttm) AS period_to,
       count(*) AS version_count
FROM periods
GROUP BY account_key, acc_type, cost_centre, period
"""

COST_CENTRE_DAILY_FLOWS_SQL = f"""
WITH attributed AS (
    SELECT DISTINCT ON (line) cost_centre, transaction_datetime::DATE AS transaction_date, transaction_amount
    FROM (SELECT *, row_number() OVER () AS line FROM deposit_legs WHERE core = 'classic') leg
    LEFT JOIN (FROM account_versions WHERE acc_type = 'DDA' AND product_code = 'DDA') version
      ON version.account_key::VARCHAR = right(leg.account_number, 9)
     AND leg.transaction_datetime::TIMESTAMP BETWEEN version.src_eff_from_dttm AND version.src_eff_to_dttm
    WHERE transaction_datetime IS NOT NULL
    ORDER BY src_eff_from_dttm DESC, cost_centre DESC NULLS LAST
)
SELECT cost_centre, transaction_date, count(*) AS leg_count, {INFLOW}, {OUTFLOW} FROM attributed GROUP BY ALL
"""

ACCOUNT_MONTHLY_POSITION_SQL = f"""
WITH {VALID_LEGS_CTE}, calendar AS (
    SELECT account_number,
           unnest(
               generate_series(min(month_start), (SELECT last_day(max(month_start)) FROM legs), INTERVAL 1 DAY)
           )::DATE AS transaction_date
    FROM legs
    GROUP BY account_number
), positions AS (
    SELECT account_number, transaction_date,
           coalesce(sum(sum(transaction_amount)) OVER (PARTITION BY account_number ORDER BY transaction_date), 0)
               AS funds
    FROM calendar LEFT JOIN legs USING (account_number, transaction_date)
    GROUP BY account_number, transaction_date
)
SELECT account_number, date_trunc('month', transaction_date)::DATE AS month_start, sum(funds) AS position_day_sum,
       sum(funds) / count(*) AS average_position, min(funds) AS lowest_position,
       max(funds) FILTER (transaction_date = last_day(transaction_date)) AS closing_position
FROM positions
GROUP BY ALL
"""

SALARY_OUTFLOW_SQL = f"""
WITH {VALID_LEGS_CTE}, salaries AS (
    SELECT account_number, transaction_datetime AS salary_time, sum(transaction_amount) AS salary_amount
    FROM legs
    WHERE transaction_type = 'SALARY' AND transaction_amount > 0
    GROUP BY ALL
)
SELECT *, 2 * outflow >= salary_amount AS swept
FROM (
    SELECT salaries.*, count(transaction_amount) AS debit_count, {OUTFLOW}
    FROM salaries LEFT JOIN (FROM legs WHERE transaction_amount < 0 AND counterparty_bsb NOT LIKE '02%') debit
      ON debit.account_number = salaries.account_number AND debit.transaction_datetime > salary_time
     AND debit.transaction_datetime <= salary_time + INTERVAL 72 HOUR
    GROUP BY ALL
)
"""

RECURRING_FLOWS_SQL = f"""
WITH {VALID_LEGS_CTE}, days AS (
    SELECT account_number, counterparty, flow_direction, transaction_date,
           min(abs(transaction_amount)) AS smallest, max(abs(transaction_amount)) AS largest,
           transaction_date - lag(transaction_date)
               OVER (PARTITION BY account_number, counterparty, flow_direction ORDER BY transaction_date) AS gap
    FROM legs
    WHERE counterparty IS NOT NULL
    GROUP BY account_number, counterparty, flow_direction, transaction_date
)
SELECT account_number, counterparty, flow_direction,
       CASE WHEN avg((gap BETWEEN 6 AND 8)::INT) >= 0.75 THEN 'weekly'
            WHEN avg((gap BETWEEN 13 AND 15)::INT) >= 0.75 THEN 'fortnightly'
            WHEN avg((gap BETWEEN 28 AND 31)::INT) >= 0.75 THEN 'monthly' END AS cadence,
       count(*) AS day_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       min(smallest) AS least_amount, max(largest) AS greatest_amount
FROM days
GROUP BY ALL
HAVING day_count >= 4 AND cadence IS NOT NULL
"""

DAILY_OUTFLOW_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT account_bsb, transaction_datetime::DATE AS transaction_date, {OUTFLOW}
    FROM deposit_legs
    WHERE transaction_amount < 0
    GROUP BY ALL
), history AS (
    SELECT days.*, past.outflow::DECIMAL(36, 11) AS earlier,
           median(earlier) OVER (PARTITION BY days.account_bsb, days.transaction_date) AS usual
    FROM days JOIN days past USING (account_bsb)
    WHERE days.transaction_date - past.transaction_date IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT account_bsb, transaction_date, outflow, usual::DOUBLE AS usual_outflow,
       median(abs(earlier - usual))::DOUBLE AS usual_deviation,
       abs(outflow::DECIMAL(36, 11) - usual) > 5 * median(abs(earlier - usual)) AS unusual
FROM history
GROUP BY account_bsb, transaction_date, outflow, usual
HAVING count(*) >= 4
"""

CUSTOMER_MONTHLY_FLOWS_SQL = f"""
WITH {VALID_LEGS_CTE}, {OWNERS_CTE}
SELECT ocv_id, month_start, count(DISTINCT account_number) AS account_count, count(*) AS leg_count,
       sum(greatest(transaction_amount, 0) / sharers) AS inflow,
       sum(greatest(-transaction_amount, 0) / sharers) AS outflow
FROM legs JOIN (SELECT *, count(*) OVER (PARTITION BY account_number) AS sharers FROM owners) USING (account_number)
GROUP BY ALL
"""

MAIN_BANK_TRANSITIONS_SQL = f"""
WITH statuses AS (
    SELECT ocv_id, summary_date, if(sum(all_retail_mfi_flag) > 0, 'Y', 'N') AS status
    FROM customer_flags
    WHERE summary_date = last_day(summary_date)
    GROUP BY ALL
), earlier AS (SELECT ocv_id, last_day(summary_date + 1) AS month_end, status FROM statuses),
later AS (SELECT ocv_id, summary_date AS month_end, status FROM statuses)
SELECT month_end, coalesce(earlier.status, 'absent') AS old_status, coalesce(later.status, 'absent') AS new_status,
       count(*) AS customer_count, coalesce(sum(inflow), 0) AS inflow, coalesce(sum(outflow), 0) AS outflow
FROM earlier FULL JOIN later USING (ocv_id, month_end)
LEFT JOIN (SELECT *, last_day(month_start) AS month_end FROM ({CUSTOMER_MONTHLY_FLOWS_SQL})) USING (ocv_id, month_end)
WHERE month_end IN (SELECT month_end FROM earlier INTERSECT SELECT month_end FROM later)
GROUP BY ALL
"""

FLOWS_BY_POSTING_MONTH_FLAG_SQL = f"""
WITH owned AS (
    FROM deposit_accounts JOIN account_owners USING (account_number, product_code, sub_product_code)
    WHERE legal_owner_indicator = 'Y'
), matches AS (
    SELECT line, transaction_datetime::DATE AS transaction_date, src_portfolio, transaction_amount,
           owned.marketing_code,
           CASE WHEN sum(all_retail_mfi_flag) > 0 THEN 'Y' WHEN count(owned.account_number) > 0 THEN 'N' END AS flag
    FROM (SELECT *, row_number() OVER () AS line FROM ({ALL_TRANSACTIONS_SQL}) WHERE transaction_datetime IS NOT NULL)
    LEFT JOIN owned ON account_number = src_account_number AND product_code = src_product_code
                   AND sub_product_code = src_sub_product_code
    LEFT JOIN customer_flags ON customer_flags.ocv_id = owned.ocv_id
                            AND summary_date = date_trunc('month', transaction_datetime)::DATE - 1
    GROUP BY ALL
)
SELECT transaction_date, src_portfolio, flag AS all_retail_mfi_flag, count(*) AS transaction_count, {INFLOW}, {OUTFLOW}
FROM (SELECT DISTINCT ON (line) * FROM matches ORDER BY flag DESC)
GROUP BY ALL
"""

OWN_ACCOUNT_SWITCHING_SQL = f"""
{build_pairing_ctes(RUN_DAY)}, {OWNERS_CTE}, debits AS (
    SELECT *, EXISTS (
        FROM owners payer JOIN owners payee USING (ocv_id)
        WHERE payer.account_number = src_account_number AND payee.account_number = dst_account_number
    ) AS switched
    FROM paired
    WHERE transaction_amount < 0
)
SELECT date_trunc('month', transaction_datetime)::DATE AS month_start, transaction_src AS src_core, dst_core,
       src_product_group, dst_product_group,
       count(*) FILTER (switched) AS switch_count, sum(if(switched, -transaction_amount, 0)) AS switch_amount,
       count(*) FILTER (NOT switched) AS other_count, sum(if(switched, 0, -transaction_amount)) AS other_amount
FROM debits
GROUP BY ALL
"""

TERM_DEPOSIT_PAYOUT_RETENTION_SQL = f"""
WITH {OWNERS_CTE}, payouts AS (
    SELECT DISTINCT acct_number, posted_at::DATE AS payout_date, txn_amount AS payout_amount, padded_account
    FROM ({CURRENT_TERM_POSTINGS_SQL})
    WHERE tran_type = 'D' AND acct_number IS NOT NULL AND posted_at IS NOT NULL AND txn_amount > 0
)
SELECT DISTINCT ON (acct_number, payout_date, payout_amount)
       acct_number, payout_date, payout_amount, credit.ocv_id IS NOT NULL AS retained,
       credit.transaction_datetime AS credited_at, credit.account_number AS credited_account
FROM payouts
LEFT JOIN owners holder ON holder.account_number = padded_account
LEFT JOIN (FROM deposit_legs JOIN owners USING (account_number)) credit
  ON credit.ocv_id = holder.ocv_id AND credit.transaction_amount = payout_amount
 AND credit.transaction_datetime::DATE BETWEEN payout_date AND payout_date + 3
ORDER BY credited_at NULLS LAST, credited_account
"""

STRATIFIED_AUDIT_SAMPLE_SQL = f"""
WITH legs AS (
    SELECT DISTINCT core, transaction_id, transaction_datetime, transaction_amount, month_start,
           CASE WHEN abs(transaction_amount) < 100 THEN 'small' WHEN abs(transaction_amount) < 10000 THEN 'medium'
                ELSE 'large' END AS size_band
    FROM ({LEGS_SQL})
    WHERE transaction_id IS NOT NULL AND transaction_datetime IS NOT NULL AND transaction_amount IS NOT NULL
)
SELECT *, greatest(count(*) OVER stratum / 50, 1) AS weight
FROM legs
WINDOW stratum AS (PARTITION BY core, month_start, size_band)
QUALIFY row_number() OVER (
    stratum ORDER BY sha256('audit|' || transaction_id), transaction_datetime, transaction_amount
) <= 50
"""
