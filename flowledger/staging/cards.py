"""Staging transformations for credit card postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowledger.functions.money import from_cents, signed
from flowledger.functions.text import digits_to_number, format_plain_decimal
from flowledger.operators.joins import lookup
from flowledger.staging.classification import build_portfolio_lookup
from flowledger.staging.shape import to_transaction_schema

SOURCE_NAME = "Consumer_Cards"
PRODUCT_GROUP = "Consumer_Cards"

# Card feed codes: the two monetary posting types, the posted status and the excluded input source.
DEBIT = "D"
CREDIT = "C"
POSTED = 0
EXCLUDED_INPUT_SOURCE = "9"


def standardise_card_postings(card_postings: DataFrame) -> DataFrame:
    """Filter to posted debits and credits and map them to the common column names, without adding labels.

    The feeds have no posting time, so the load time is used instead. Debits increase the outstanding
    balance and are therefore positive.
    """
    posting_type = col("mt_type")
    is_included = (
        posting_type.isin(DEBIT, CREDIT)
        & (col("posting_flag") == POSTED)
        & (col("input_source") != EXCLUDED_INPUT_SOURCE)
    )
    return card_postings.filter(is_included).select(
        col("rec_eff_from_ts").alias("transaction_datetime"),
        lit(SOURCE_NAME).alias("transaction_src"),
        posting_type.alias("transaction_type"),
        col("card_account").alias("src_account_number"),
        format_plain_decimal(col("org")).alias("src_product_code"),
        col("logo").cast("string").alias("src_sub_product_code"),
        signed(from_cents("mt_amount"), posting_type == DEBIT).alias(
            "transaction_amount"
        ),
    )


def label_card_postings(
    postings: DataFrame, classification: DataFrame, product_group: str = PRODUCT_GROUP
) -> DataFrame:
    """Join portfolio labels to standardised postings and convert them to the transaction schema.

    Labels come from the products in `product_group`, regardless of cost centre.
    """
    labels_df = build_portfolio_lookup(
        classification.filter(col("product_group") == product_group)
    )
    # Normalise the join key: card product codes are numeric but may have leading zeros in the product sheet.
    labels_df = labels_df.withColumn(
        "product_code", format_plain_decimal(digits_to_number(col("product_code")))
    )
    join_keys = {
        "product_code": "src_product_code",
        "sub_product_code": "src_sub_product_code",
    }
    return to_transaction_schema(lookup(postings, labels_df, join_keys))
