"""Reference SQL for the staging jobs, written for DuckDB with its time zone set to UTC."""

from __future__ import annotations


def _in_list_sql(attribute: str) -> str:
    return f"(arm.{attribute}_in IS NULL OR list_contains(arm.{attribute}_in, product.{attribute}))"


def _not_in_list_sql(attribute: str) -> str:
    return f"(arm.{attribute}_not_in IS NULL OR NOT list_contains(arm.{attribute}_not_in, product.{attribute}))"


def _parse_number_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^[0-9]+$') AS DECIMAL(38, 9))"


def _null_columns_sql(columns: str) -> str:
    return ", ".join(f"NULL::VARCHAR AS {name}" for name in columns.split())


_PARTY_ATTRIBUTES = "account_number bsb_number portfolio product_group product_code sub_product_code marketing_code term".split()
_SRC_COLUMNS = ", ".join(f"src_{name}" for name in _PARTY_ATTRIBUTES)
_DST_COLUMNS = ", ".join(f"dst_{name}" for name in _PARTY_ATTRIBUTES)
_HEADER_COLUMNS = "transaction_datetime, transaction_id, transaction_puid, transaction_src, transaction_type, transaction_status"
_NULL_DST_COLUMNS = _null_columns_sql(_DST_COLUMNS.replace(",", ""))
_NULL_DEPOSIT_COLUMNS = _null_columns_sql(
    "transaction_id transaction_puid transaction_status src_marketing_code src_term"
)

# Deposit legs with the derived columns shared by many queries.
LEGS_SQL = """
SELECT *,
       coalesce(transfer_puid, payment_puid, bpay_puid) AS puid,
       coalesce(transfer_destination_account_number, payment_other_entity_account_number) AS counterparty,
       coalesce(transfer_destination_account_bsb, payment_other_entity_account_bsb) AS counterparty_bsb,
       transaction_datetime::DATE AS transaction_date,
       date_trunc('month', transaction_datetime)::DATE AS month_start,
       if(transaction_amount >= 0, 'IN', 'OUT') AS flow_direction
FROM deposit_legs
"""

CURRENT_TERM_POSTINGS_SQL = """
SELECT *,
       if(length(txn_post_date::VARCHAR) = 8, try_strptime(txn_post_date::VARCHAR, '%Y%m%d'), NULL) AS posted_at,
       printf('%023d', acct_number) AS padded_account,
       if(txn_amount_sign = '+', txn_amount, -txn_amount) AS signed_amount
FROM td_postings
WHERE rec_eff_to_ts = TIMESTAMPTZ '9999-12-31 00:00:00+00'
"""

POSTED_CARDS_SQL = """
SELECT *, (mt_amount * if(mt_type = 'C', -0.01, 0.01))::DECIMAL(38, 9) AS signed_amount
FROM card_postings
WHERE posting_flag = 0 AND mt_type IN ('D', 'C') AND input_source <> '9'
"""

PRODUCT_CLASSIFICATION_SQL = f"""
WITH product AS (
    SELECT *, row_number() OVER () AS line,
           profit_centre::VARCHAR AS profit_centre_text, profit_centre_text[:4] AS cost_centre,
           if(psgl_product_code = 'V2PLUS', 'DDA', deal_type) AS product_code,
           if(psgl_product_code = 'V2PLUS', 'V2', deal_subtype) AS sub_product_code
    FROM product_mapping
)
SELECT DISTINCT v0, portfolio, product_group, division_name, funds_type, bu, cost_centre, product_code, sub_product_code
FROM product JOIN portfolio_rules arm
  ON {_in_list_sql("division_name")} AND {_in_list_sql("funds_type")} AND {_in_list_sql("bu")} AND {_in_list_sql("retail_mapping")}
 AND {_in_list_sql("commercial_mapping")} AND {_not_in_list_sql("commercial_mapping")} AND {_in_list_sql("psgl_product_code")}
 AND {_in_list_sql("sub_product_code")} AND {_in_list_sql("cost_centre")} AND {_not_in_list_sql("cost_centre")}
QUALIFY arm_id = min(arm_id) OVER (PARTITION BY line, rule_no)
ORDER BY v0, portfolio, product_group NULLS FIRST
"""

ACCOUNT_COST_CENTRE_MAP_SQL = """
SELECT if(acc_type = 'HL', right(account_key::VARCHAR, 9), account_key::VARCHAR) AS account_number,
       bsb, acc_type, sub_product_code, cost_centre,
       min(src_eff_from_dttm) AS effective_from_datetime, max(src_eff_to_dttm) AS effective_to_datetime
FROM account_versions
WHERE acc_type || '/' || product_code IN ('DDA/DDA', 'CDA/CDA', 'HL/ILS')
GROUP BY ALL
"""

ACCOUNT_MARKETING_CODES_SQL = (
    "SELECT account_number, marketing_code FROM deposit_accounts GROUP BY ALL"
)


def build_owner_flags_sql(run_day: str) -> str:
    """Build the query for the owner flags that apply to a run."""
    return f"""
    SELECT account_number, product_code, sub_product_code, marketing_code,
           if(sum(flag.all_retail_mfi_flag) > 0, 'Y', 'N') AS all_retail_mfi_flag
    FROM deposit_accounts
    JOIN (FROM account_owners WHERE legal_owner_indicator = 'Y') USING (account_number, product_code, sub_product_code)
    LEFT JOIN (FROM customer_flags WHERE summary_date = last_day(DATE '{run_day}' - INTERVAL 1 MONTH)) flag
        USING (ocv_id)
    GROUP BY ALL
    """


def _core_legs_sql(core: str, run_day: str, replayed: bool) -> str:
    loaded_at_filter = f"AND loaded_at::DATE < DATE '{run_day}'" if replayed else ""
    return f"FROM ({LEGS_SQL}) WHERE core = '{core}' AND transaction_date < DATE '{run_day}' {loaded_at_filter}"


_LABELLED_LEG_COLUMNS = """
leg.transaction_datetime, leg.transaction_id, leg.puid AS transaction_puid, leg.core AS transaction_src,
leg.transaction_type, leg.transaction_status, leg.account_number AS src_account_number,
leg.account_bsb AS src_bsb_number, label.portfolio AS src_portfolio, label.product_group AS src_product_group,
leg.product_code AS src_product_code, leg.sub_product_code AS src_sub_product_code,
leg.marketing_code AS src_marketing_code, NULL::VARCHAR AS src_term, leg.counterparty AS dst_account_number,
leg.counterparty_bsb AS dst_bsb_number, leg.transaction_amount
"""


def build_classic_legs_sql(
    run_day: str, replayed: bool = False, columns: str = _LABELLED_LEG_COLUMNS
) -> str:
    """Build the query for a run's labelled classic legs; `leg.line` is the row number before join fan-out."""
    return f"""
    SELECT {columns}
    FROM (
        SELECT *, row_number() OVER () AS line, {_parse_number_sql("right(account_bsb, 4)")} AS branch
        {_core_legs_sql("classic", run_day, replayed)}
    ) leg
    LEFT JOIN (FROM ({ACCOUNT_COST_CENTRE_MAP_SQL}) WHERE acc_type = 'DDA') span
      ON span.account_number = right(leg.account_number, 9) AND span.bsb = leg.branch
     AND span.sub_product_code = leg.sub_product_code
     AND leg.transaction_datetime::TIMESTAMP BETWEEN span.effective_from_datetime AND span.effective_to_datetime
    LEFT JOIN ({PRODUCT_CLASSIFICATION_SQL}) label
      ON label.cost_centre = span.cost_centre::VARCHAR AND label.product_code = leg.product_code
     AND label.sub_product_code = leg.sub_product_code
    """


def build_plus_legs_sql(
    run_day: str, replayed: bool = False, columns: str = _LABELLED_LEG_COLUMNS
) -> str:
    """Build the query for a run's labelled plus legs; `leg.line` is the row number before join fan-out."""
    return f"""
    SELECT {columns}
    FROM (SELECT *, row_number() OVER () AS line {_core_legs_sql("plus", run_day, replayed)}) leg
    LEFT JOIN ({ACCOUNT_MARKETING_CODES_SQL}) on_file ON on_file.account_number = leg.account_number
    LEFT JOIN ({PRODUCT_CLASSIFICATION_SQL}) label
      ON label.cost_centre = right(leg.account_bsb, 4)
     AND label.sub_product_code = leg.sub_product_code || '|' || on_file.marketing_code
    """


def build_pairing_ctes(run_day: str, replayed: bool = False) -> str:
    """Build the WITH clause that defines the `legs` and `paired` CTEs for the query that follows."""
    partner_columns = ", ".join(
        f"partner.src_{name} AS dst_{name}" for name in _PARTY_ATTRIBUTES
    )
    return f"""
    WITH legs AS MATERIALIZED (({build_classic_legs_sql(run_day, replayed)}) UNION ALL ({build_plus_legs_sql(run_day, replayed)})),
    pairable AS (FROM legs QUALIFY count(dst_account_number) OVER (PARTITION BY transaction_puid) = 2),
    paired AS MATERIALIZED (
        SELECT own.* EXCLUDE (dst_account_number, dst_bsb_number), {partner_columns}, partner.transaction_src AS dst_core
        FROM pairable own JOIN pairable partner
          ON own.transaction_puid = partner.transaction_puid AND own.src_account_number <> partner.src_account_number
    )
    """


def build_deposits_sql(run_day: str, replayed: bool = False) -> str:
    """Build the query for a run's paired and unpaired deposit transactions."""
    return f"""
    {build_pairing_ctes(run_day, replayed)}
    SELECT {_HEADER_COLUMNS}, {_SRC_COLUMNS}, {_DST_COLUMNS}, transaction_amount
    FROM (
        FROM paired
        UNION ALL BY NAME
        FROM legs ANTI JOIN paired USING (transaction_id, transaction_src)
        WHERE NOT EXISTS (FROM paired WHERE paired.transaction_id IS NULL)
          AND (legs.transaction_id IS NOT NULL OR NOT EXISTS (FROM paired))
    )
    """


TERM_DEPOSIT_TRANSACTIONS_SQL = f"""
SELECT {_HEADER_COLUMNS}, {_SRC_COLUMNS}, {_DST_COLUMNS}, transaction_amount
FROM (
    SELECT posting.posted_at::TIMESTAMPTZ AS transaction_datetime, 'Term Deposit' AS transaction_src,
           MAP {{'C': 'TD_CREDIT', 'D': 'TD_DEBIT'}}[posting.tran_type] AS transaction_type,
           posting.padded_account AS src_account_number, posting.plain_bsb AS src_bsb_number,
           label.portfolio AS src_portfolio, label.product_group AS src_product_group,
           posting.product_code AS src_product_code, posting.sub_product_code AS src_sub_product_code,
           posting.signed_amount AS transaction_amount, {_NULL_DEPOSIT_COLUMNS}, {_NULL_DST_COLUMNS}
    FROM (SELECT *, replace(acct_bsb, '-', '') AS plain_bsb FROM ({CURRENT_TERM_POSTINGS_SQL})) posting
    LEFT JOIN (FROM ({ACCOUNT_COST_CENTRE_MAP_SQL}) WHERE acc_type = 'CDA') span
      ON span.account_number = right(posting.padded_account, 9) AND span.bsb = {_parse_number_sql("posting.plain_bsb")}
     AND span.sub_product_code = posting.sub_product_code
     AND posting.posted_at BETWEEN span.effective_from_datetime AND span.effective_to_datetime
    LEFT JOIN ({PRODUCT_CLASSIFICATION_SQL}) label
      ON label.cost_centre = span.cost_centre::VARCHAR AND label.product_code = posting.product_code
     AND label.sub_product_code = posting.sub_product_code
)
"""

CARD_TRANSACTIONS_SQL = rf"""
SELECT {_HEADER_COLUMNS}, {_SRC_COLUMNS}, {_DST_COLUMNS}, transaction_amount
FROM (
    SELECT card.rec_eff_from_ts AS transaction_datetime, 'Consumer_Cards' AS transaction_src,
           card.mt_type AS transaction_type, card.card_account AS src_account_number, {_null_columns_sql("src_bsb_number")},
           label.portfolio AS src_portfolio, label.product_group AS src_product_group,
           regexp_replace(card.org::VARCHAR, '\.?0*$', '') AS src_product_code,
           card.logo::VARCHAR AS src_sub_product_code,
           card.signed_amount AS transaction_amount, {_NULL_DEPOSIT_COLUMNS}, {_NULL_DST_COLUMNS}
    FROM ({POSTED_CARDS_SQL}) card
    LEFT JOIN (FROM ({PRODUCT_CLASSIFICATION_SQL}) WHERE product_group = 'Consumer_Cards') label
      ON {_parse_number_sql("label.product_code")} = card.org AND label.sub_product_code = card.logo::VARCHAR
)
"""


def build_transactions_sql(run_day: str, replayed: bool = False) -> str:
    """Build the query that unions a run's transactions from all ledgers."""
    ledger_queries = (
        build_deposits_sql(run_day, replayed),
        TERM_DEPOSIT_TRANSACTIONS_SQL,
        CARD_TRANSACTIONS_SQL,
    )
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in ledger_queries)


RUN_DAY = "2024-06-28"

ACCOUNT_OWNER_FLAGS_SQL = build_owner_flags_sql(RUN_DAY)
CLASSIC_LEGS_LABELLED_SQL = build_classic_legs_sql(RUN_DAY)
PLUS_LEGS_LABELLED_SQL = build_plus_legs_sql(RUN_DAY)
DEPOSIT_TRANSACTIONS_SQL = build_deposits_sql(RUN_DAY)
ALL_TRANSACTIONS_SQL = build_transactions_sql(RUN_DAY)

DEPOSIT_TRANSACTIONS_NULL_SAFE_SQL = f"""
{build_pairing_ctes(RUN_DAY)}
SELECT {_HEADER_COLUMNS}, {_SRC_COLUMNS}, {_DST_COLUMNS}, transaction_amount
FROM (
    FROM paired
    UNION ALL BY NAME
    FROM legs
    ANTI JOIN paired itself USING (transaction_puid, src_account_number)
    ANTI JOIN (FROM paired WHERE transaction_id <> '') namesake USING (transaction_id, transaction_src)
)
"""


def _postings_as_of_sql(as_of_date: str) -> str:
    return f"""
    SELECT posting_id, amount, true AS present
    FROM (SELECT *, if(txn_amount_sign = '+', txn_amount, -txn_amount) AS amount FROM td_postings)
    WHERE TIMESTAMPTZ '{as_of_date} 00:00:00+00' BETWEEN rec_eff_from_ts AND rec_eff_to_ts
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY rec_eff_from_ts DESC, amount DESC NULLS LAST) = 1
    """


TERM_DEPOSIT_CORRECTIONS_SQL = f"""
SELECT posting_id,
       CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'withdrawn' ELSE 'corrected' END
           AS change_kind,
       earlier.amount AS old_amount, later.amount AS new_amount
FROM ({_postings_as_of_sql("2024-05-01")}) earlier FULL JOIN ({_postings_as_of_sql("2024-06-01")}) later USING (posting_id)
WHERE change_kind <> 'corrected' OR earlier.amount IS DISTINCT FROM later.amount
"""
