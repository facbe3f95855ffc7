"""Normalize the deposit legs of the two core systems and label them with portfolio and product group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, struct, when

from flowledger.functions.text import digits_to_number, last_characters
from flowledger.functions.time import timestamp_literal, to_utc_ntz
from flowledger.operators.joins import all_of, lookup, union_all, without_nulls
from flowledger.operators.packing import (
    pack_strings,
    get_packed_string,
    get_string_columns,
    unpack_strings,
)
from flowledger.runs import Run
from flowledger.staging.accounts import (
    ACCOUNT_KEY_LENGTH,
    ACCOUNT_PRODUCT_COLUMNS,
    DEPOSIT_MASTER,
    SPAN_COLUMNS,
)
from flowledger.staging.classification import build_portfolio_lookup

CLASSIC = "classic"
PLUS = "plus"
CORES = (CLASSIC, PLUS)

OWN_BSB_PREFIX = "02"

PAYMENT_ID_COLUMNS = ("transfer_puid", "payment_puid", "bpay_puid")

# The columns that fully determine a normalized leg's labels.
LABEL_INPUT_COLUMNS = (
    "transaction_src",
    "src_account_number",
    "src_bsb_number",
    "src_product_code",
    "src_sub_product_code",
    "transaction_datetime",
)

# Packed last, so that the codes repeated across legs stay adjacent and compress well.
_ID_COLUMNS = ("transaction_id", "transaction_puid")


def payment_id() -> Column:
    """Return the id shared by the legs of a payment, from whichever payment system issued it."""
    return coalesce(*PAYMENT_ID_COLUMNS)


def counterparty_account() -> Column:
    """Return the counterparty's account number, for both debits and credits."""
    return coalesce(
        "transfer_destination_account_number", "payment_other_entity_account_number"
    )


def counterparty_bsb() -> Column:
    """Return the counterparty's BSB."""
    return coalesce(
        "transfer_destination_account_bsb", "payment_other_entity_account_bsb"
    )


def is_external_debit() -> Column:
    """Check whether a leg pays an account at another bank."""
    return (col("transaction_amount") < 0) & ~counterparty_bsb().startswith(
        OWN_BSB_PREFIX
    )


def normalize_legs(deposit_legs: DataFrame) -> DataFrame:
    """Map the legs of both cores to the common column names, dropping null timestamps. Labels are added later."""
    return deposit_legs.filter(
        col("core").isin(*CORES) & isnotnull("transaction_datetime")
    ).select(
        "transaction_datetime",
        "transaction_id",
        payment_id().alias("transaction_puid"),
        col("core").alias("transaction_src"),
        "transaction_type",
        "transaction_status",
        col("account_number").alias("src_account_number"),
        col("account_bsb").alias("src_bsb_number"),
        col("product_code").alias("src_product_code"),
        col("sub_product_code").alias("src_sub_product_code"),
        col("marketing_code").alias("src_marketing_code"),
        lit(None).cast("string").alias("src_term"),
        counterparty_account().alias("dst_account_number"),
        counterparty_bsb().alias("dst_bsb_number"),
        "transaction_amount",
        "loaded_at",
    )


def filter_closed_days(legs: DataFrame, run: Run) -> DataFrame:
    """Keep the legs visible to `run` that were posted before the run day, which is still incomplete."""
    return legs.filter(is_in_closed_day(run))


def is_in_closed_day(run: Run, struct_column: str | None = None) -> Column:
    """Check whether the row, or the leg nested in `struct_column`, passes `filter_closed_days` for `run`."""
    posted_at, loaded_at = (
        col(f"{struct_column}.{name}" if struct_column else name)
        for name in ("transaction_datetime", "loaded_at")
    )
    is_before_run_day = posted_at < timestamp_literal(run.day)
    return (
        (loaded_at < timestamp_literal(run.time)) & is_before_run_day
        if run.replayed
        else is_before_run_day
    )


def label_legs(
    legs: DataFrame,
    cost_centres: DataFrame,
    marketing_codes: DataFrame,
    classification: DataFrame,
    bulk: bool = False,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add `src_portfolio` and `src_product_group` to normalized legs.

    A classic leg is classified by its product and its account's cost centre as of the transaction time.
    A plus leg is classified by its branch and by its sub product combined with the account's code in
    `marketing_codes`. Each match produces a row, and unmatched legs get null labels.

    Both cores go through the same two joins, so the legs are read once and shuffled at most once by
    account. Use `bulk` when legs far outnumber their accounts: with a shuffle hash join, each task holds
    only its partition of the accounts and streams the packed legs without sorting them.

    `attributes` has extra columns per account and product, which are joined in the same shuffle. This is only
    an optimization: callers must still look up values left null, e.g. for accounts missing from the mappings.
    """
    # Plus accounts are keyed by account number only, so use placeholders for the other two join keys.
    placeholder_branch = lit(0)
    placeholder_product = lit("")
    account_lookup = union_all(
        [
            cost_centres.filter(col("acc_type") == DEPOSIT_MASTER).withColumn(
                "core", lit(CLASSIC)
            ),
            marketing_codes.withColumns(
                {
                    "core": lit(PLUS),
                    "bsb": placeholder_branch,
                    "sub_product_code": placeholder_product,
                }
            ),
        ]
    )
    account_lookup, attribute_columns = (
        (account_lookup, [])
        if attributes is None
        else _attach_account_attributes(account_lookup, attributes)
    )
    string_columns = sorted(
        get_string_columns(legs),
        key=lambda name: (name not in LABEL_INPUT_COLUMNS, name in _ID_COLUMNS),
    )

    def get_leg_column(name: str) -> Column:
        return get_packed_string(string_columns, name) if bulk else col(name)

    def choose_by_core(plus_value: Column, classic_value: Column) -> Column:
        return when(get_leg_column("transaction_src") == PLUS, plus_value).otherwise(
            classic_value
        )

    account = get_leg_column("src_account_number")
    join_predicates = [
        # Null-safe like the keys of `lookup`, so that a skewed account can be split, but with no key copy to shuffle.
        col("_key_account_number").eqNullSafe(
            choose_by_core(account, last_characters(account, ACCOUNT_KEY_LENGTH))
        ),
        col("core") == get_leg_column("transaction_src"),
        col("bsb")
        == choose_by_core(
            placeholder_branch,
            digits_to_number(_branch(get_leg_column("src_bsb_number"))),
        ),
        col("sub_product_code")
        == choose_by_core(placeholder_product, get_leg_column("src_sub_product_code")),
        (col("core") == PLUS)
        | to_utc_ntz("transaction_datetime").between(*map(col, SPAN_COLUMNS)),
    ]
    account_lookup = without_nulls(account_lookup, "account_number").withColumnRenamed(
        "account_number", "_key_account_number"
    )
    join_condition = all_of(join_predicates)
    if bulk:
        with_account = unpack_strings(
            pack_strings(legs, string_columns).join(
                account_lookup.hint("shuffle_hash"), join_condition, "left"
            ),
            string_columns,
        )
    else:
        with_account = legs.join(account_lookup, join_condition, "left")
    labelled = _classify_legs(with_account, classification)
    return labelled.select(
        *legs.columns, "src_portfolio", "src_product_group", *attribute_columns
    )


def _attach_account_attributes(
    account_lookup: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Join one attribute row per account key; also return columns exposing it to legs of that account and product."""
    join_key = last_characters("account_number", ACCOUNT_KEY_LENGTH)
    deduplicated = attributes.groupBy(join_key.alias("key")).agg(
        F.max(struct("*")).alias("offered")
    )
    matches_leg = all_of(
        col(f"offered.{name}") == col(f"src_{name}") for name in ACCOUNT_PRODUCT_COLUMNS
    )
    attribute_names = [
        name for name in attributes.columns if name not in ACCOUNT_PRODUCT_COLUMNS
    ]
    attribute_columns = [
        when(matches_leg, col(f"offered.{name}")).alias(name)
        for name in attribute_names
    ]
    return (
        lookup(account_lookup, deduplicated.hint("shuffle_hash"), {"key": join_key}),
        attribute_columns,
    )


def _classify_legs(with_account: DataFrame, classification: DataFrame) -> DataFrame:
    is_plus = col("transaction_src") == PLUS
    sub_product = col("src_sub_product_code")
    plus_sub_product = concat(sub_product, lit("|"), "marketing_code")
    return lookup(
        with_account,
        build_portfolio_lookup(classification),
        {
            "sub_product_code": when(is_plus, plus_sub_product).otherwise(sub_product),
            "cost_centre": when(is_plus, _branch("src_bsb_number")).otherwise(
                col("cost_centre").cast("string")
            ),
        },
        where=is_plus | (col("product_code") == col("src_product_code")),
    )


def _branch(bsb_number: Column | str) -> Column:
    return last_characters(bsb_number, 4)
