"""Schemas for all source tables. The ledgers declare no keys or constraints."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
BIGINT = LongType()
DECIMAL = DecimalType(38, 9)
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Attributes recorded for both the source (`src`) and destination (`dst`) side of a flow.
FLOW_SIDE_ATTRIBUTES = (
    "fi",
    "portfolio",
    "product_group",
    "product_code",
    "sub_product_code",
    "marketing_code",
    "interest_rate",
    "term",
)
FLOW_SIDE_COLUMNS = tuple(
    f"{side}_{attribute}"
    for side in ("src", "dst")
    for attribute in FLOW_SIDE_ATTRIBUTES
)

SCHEMAS = {
    "deposit_legs": _table(
        transaction_id=TEXT,
        core=TEXT,
        transaction_datetime=TIMESTAMP,
        transfer_puid=TEXT,
        payment_puid=TEXT,
        bpay_puid=TEXT,
        transaction_type=TEXT,
        transaction_status=TEXT,
        account_number=TEXT,
        account_bsb=TEXT,
        product_code=TEXT,
        sub_product_code=TEXT,
        marketing_code=TEXT,
        transfer_destination_account_number=TEXT,
        transfer_destination_account_bsb=TEXT,
        payment_other_entity_account_number=TEXT,
        payment_other_entity_account_bsb=TEXT,
        transaction_amount=DECIMAL,
        narrative=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "td_postings": _table(
        posting_id=BIGINT,
        acct_number=BIGINT,
        acct_bsb=TEXT,
        product_code=TEXT,
        sub_product_code=TEXT,
        txn_post_date=INT,
        tran_type=TEXT,
        txn_amount_sign=TEXT,
        txn_amount=DECIMAL,
        rec_eff_from_ts=TIMESTAMP,
        rec_eff_to_ts=TIMESTAMP,
    ),
    "card_postings": _table(
        card_account=TEXT,
        feed=INT,
        rec_eff_from_ts=TIMESTAMP,
        mt_type=TEXT,
        input_source=TEXT,
        org=DECIMAL,
        logo=BIGINT,
        mt_amount=DECIMAL,
        posting_flag=BIGINT,
    ),
    "transaction_updates": _table(
        key_hash=TEXT,
        transaction_date=DATE,
        last_updated_date=DATE,
        account_number=TEXT,
        transaction_type=TEXT,
        transaction_status=TEXT,
        transaction_amount=DECIMAL,
        channel=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "account_versions": _table(
        account_key=BIGINT,
        acc_type=TEXT,
        product_code=TEXT,
        sub_product_code=TEXT,
        bsb=DECIMAL,
        cost_centre=BIGINT,
        src_eff_from_dttm=TIMESTAMP_NTZ,
        src_eff_to_dttm=TIMESTAMP_NTZ,
    ),
    "deposit_accounts": _table(
        account_number=TEXT,
        product_code=TEXT,
        sub_product_code=TEXT,
        marketing_code=TEXT,
    ),
    "account_owners": _table(
        account_number=TEXT,
        product_code=TEXT,
        sub_product_code=TEXT,
        ocv_id=BIGINT,
        legal_owner_indicator=TEXT,
    ),
    "customer_flags": _table(
        ocv_id=BIGINT, summary_date=DATE, all_retail_mfi_flag=BIGINT
    ),
    "flow_log": _table(
        row_key=TEXT,
        hash_diff=TEXT,
        transaction_date=DATE,
        flow_direction=TEXT,
        **dict.fromkeys(FLOW_SIDE_COLUMNS, TEXT),
        transaction_type=TEXT,
        all_retail_mfi_flag=TEXT,
        transaction_amount=DECIMAL,
        transaction_count=BIGINT,
        _deleted_flg=INT,
        _insert_time=TIMESTAMP,
    ),
    "bsb_directory": _table(bsb_number=TEXT, fi_name=TEXT),
    "product_mapping": _table(
        division_name=TEXT,
        funds_type=TEXT,
        bu=TEXT,
        retail_mapping=TEXT,
        commercial_mapping=TEXT,
        psgl_product_code=TEXT,
        profit_centre=BIGINT,
        deal_type=TEXT,
        deal_subtype=TEXT,
    ),
    "portfolio_rules": _table(
        arm_id=BIGINT,
        rule_no=INT,
        v0=TEXT,
        portfolio=TEXT,
        product_group=TEXT,
        division_name_in=TEXT_ARRAY,
        funds_type_in=TEXT_ARRAY,
        bu_in=TEXT_ARRAY,
        retail_mapping_in=TEXT_ARRAY,
        commercial_mapping_in=TEXT_ARRAY,
        commercial_mapping_not_in=TEXT_ARRAY,
        psgl_product_code_in=TEXT_ARRAY,
        sub_product_code_in=TEXT_ARRAY,
        cost_centre_in=TEXT_ARRAY,
        cost_centre_not_in=TEXT_ARRAY,
    ),
}
