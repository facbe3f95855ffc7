"""Reference SQL for the graph jobs, written for DuckDB with its time zone set to UTC."""

from __future__ import annotations

from flowledger.analytics.sql import OWNERS_CTE
from flowledger.staging.sql import LEGS_SQL

PAYMENTS_CTE = f"""
payments AS MATERIALIZED (
    SELECT account_number AS payer, counterparty AS payee, transaction_datetime AS paid_at,
           -transaction_amount AS amount
    FROM ({LEGS_SQL})
    WHERE transaction_amount < 0 AND account_number <> counterparty
      AND account_number IN (SELECT account_number FROM deposit_accounts)
      AND counterparty IN (SELECT account_number FROM deposit_accounts)
)
"""

_HOUSEHOLDS_CTE = f"""
RECURSIVE {OWNERS_CTE},
partners AS (SELECT DISTINCT a.ocv_id AS one, b.ocv_id AS other FROM owners a JOIN owners b USING (account_number)),
reached(ocv_id, origin) AS (
    SELECT ocv_id, ocv_id FROM owners
    UNION
    SELECT other, origin FROM reached JOIN partners ON one = ocv_id WHERE origin < other
), members AS (SELECT ocv_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""

OWNERSHIP_GROUPS_SQL = f"""
WITH {_HOUSEHOLDS_CTE}
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT ocv_id) AS customer_count, count(DISTINCT account_number) AS account_count
    FROM members JOIN owners USING (ocv_id)
    GROUP BY ALL
) USING (group_id)
"""

HOUSEHOLD_MONTHLY_FLOWS_SQL = f"""
WITH {_HOUSEHOLDS_CTE}, homes AS (SELECT DISTINCT account_number, group_id FROM members JOIN owners USING (ocv_id))
SELECT own.group_id, month_start, count(*) AS leg_count,
       sum(if(sibling.group_id IS NULL, greatest(transaction_amount, 0), 0)) AS inflow,
       sum(if(sibling.group_id IS NULL, greatest(-transaction_amount, 0), 0)) AS outflow,
       sum(if(sibling.group_id IS NULL, 0, greatest(-transaction_amount, 0))) AS moved_inside
FROM ({LEGS_SQL}) JOIN homes own USING (account_number)
LEFT JOIN homes sibling ON sibling.account_number = counterparty AND sibling.group_id = own.group_id
WHERE month_start IS NOT NULL
GROUP BY ALL
"""


def _build_rank_iteration_cte(number: int) -> str:
    previous_cte = f"scores_{number - 1}"
    return f"""
    scores_{number} AS MATERIALIZED (
        SELECT account_number, n, 0.15 / n + 0.85 * (
            coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM {previous_cte} ANTI JOIN shares ON payer = account_number) / n
        ) AS score
        FROM {previous_cte} LEFT JOIN (
            SELECT payee, sum(score * share) AS received
            FROM shares JOIN {previous_cte} ON payer = account_number
            GROUP BY payee
        ) ON payee = account_number
    )"""


ACCOUNT_FLOW_RANK_SQL = f"""
WITH {PAYMENTS_CTE},
shares AS MATERIALIZED (SELECT payer, payee, amount / sum(amount) OVER (PARTITION BY payer) AS share FROM payments),
scores_0 AS MATERIALIZED (
    SELECT account_number, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT payer AS account_number FROM payments UNION SELECT payee FROM payments)
), {", ".join(map(_build_rank_iteration_cte, range(1, 21)))}
SELECT account_number, score FROM scores_20
"""

LARGE_PAYMENT_TRACING_SQL = f"""
WITH RECURSIVE {PAYMENTS_CTE}, chains(account_number, reached_at, hops) AS (
    SELECT payee, paid_at, 1 FROM payments WHERE amount >= 50000 AND paid_at IS NOT NULL
    UNION
    SELECT payee, paid_at, hops + 1
    FROM chains JOIN payments ON payer = account_number
    WHERE amount >= 5000 AND paid_at > reached_at AND paid_at <= reached_at + INTERVAL 72 HOUR
)
SELECT account_number, min(hops) AS hops, min(reached_at) AS first_reached FROM chains GROUP BY ALL
"""
