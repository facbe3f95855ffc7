"""Pair the legs of a payment, enriching each with its counterparty's account and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flowledger.operators.joins import (
    is_key_non_null,
    lookup,
    not_in,
    add_bloom_filter_flag,
    union_all,
    without_nulls,
)
from flowledger.operators.packing import (
    pack_strings,
    get_string_columns,
    unpack_strings,
)
from flowledger.session import (
    COMPACT_CODEC,
    run_concurrently,
    stage_to_parquet,
    stage_with_metric,
)
from flowledger.staging.shape import (
    HEADER_COLUMNS,
    KNOWN_OWNER_FLAG_COLUMN,
    LEG_COLUMNS,
    DST_COLUMNS,
    SRC_COLUMNS,
    to_transaction_schema,
)

PAYMENT_KEY = ("transaction_puid",)

# Each core assigns its own leg ids, so an id alone is ambiguous.
LEG_KEY = ("transaction_id", "transaction_src")

# The columns a leg retains when paired; the `dst` columns come from its partner.
PAIRABLE_LEG_COLUMNS = (*HEADER_COLUMNS, *SRC_COLUMNS, "transaction_amount")

# The timestamps that determine whether a leg is visible to a run.
LEG_TIMESTAMP_COLUMNS = ("transaction_datetime", "loaded_at")

# A payment with more legs than this is skewed, and is never shuffled into a single task.
SKEW_THRESHOLD = 10_000


def find_pairable_payments(legs: DataFrame) -> DataFrame:
    """Return the payment ids that span multiple accounts and have exactly two labelled rows with a counterparty."""
    is_pairable = (count("dst_account_number") == 2) & (
        F.min("src_account_number") < F.max("src_account_number")
    )
    return (
        without_nulls(legs, *PAYMENT_KEY)
        .groupBy(*PAYMENT_KEY)
        .agg(is_pairable.alias("pairable"))
        .filter("pairable")
        .drop("pairable")
    )


def filter_legs_by_payments(legs: DataFrame, payments: DataFrame) -> DataFrame:
    """Keep the legs that have a non-null account and belong to one of the distinct `payments`."""
    return lookup(
        without_nulls(legs, "src_account_number"), payments, PAYMENT_KEY, "semi"
    )


def stage_pairable_legs(legs: DataFrame) -> tuple[DataFrame, Column]:
    """Stage pairable legs and check in the same pass whether all leg keys are non-null, for use by `not_in`."""
    staged, all_keys_non_null = stage_with_metric(legs, F.min(is_key_non_null(LEG_KEY)))
    return staged, lit(all_keys_non_null).cast("boolean")


def get_pairable_legs(legs: DataFrame) -> tuple[DataFrame, Column]:
    """Filter to pairable legs and apply `stage_pairable_legs`. Batches under one id, such as payrolls, are excluded."""
    return stage_pairable_legs(
        filter_legs_by_payments(legs, find_pairable_payments(legs)).select(
            *PAIRABLE_LEG_COLUMNS
        )
    )


def get_unpaired_legs(legs: DataFrame) -> DataFrame:
    """Return the legs that `get_pairable_legs` excludes."""
    return lookup(
        legs,
        find_pairable_payments(legs),
        PAYMENT_KEY,
        "anti",
        where=isnotnull("src_account_number"),
    )


def pair_legs(pairable_legs: DataFrame) -> DataFrame:
    """Join each leg to every leg of the same payment on another account, with the partner's core as `dst_core`.

    Partners are first joined to the distinct accounts of their payment, then equi-joined to those accounts' legs.
    This avoids comparing legs of the same account, bounds the work by the output size, and shuffles full rows once.
    """
    partners = pairable_legs.select(*PAYMENT_KEY, "transaction_src", *SRC_COLUMNS).toDF(
        *PAYMENT_KEY, "dst_core", *DST_COLUMNS
    )
    join_keys = [*PAYMENT_KEY, "src_account_number"]
    accounts_differ = col("src_account_number") != col("dst_account_number")
    partners_by_account = lookup(
        partners,
        pairable_legs.select(*join_keys).distinct(),
        PAYMENT_KEY,
        "inner",
        where=accounts_differ,
    )
    return lookup(pairable_legs, partners_by_account, join_keys, "inner")


def find_multi_leg_payments(legs: DataFrame) -> DataFrame:
    """Stage and return the hashes of payment ids with multiple legs, along with their `count`."""
    return stage_to_parquet(_find_duplicate_hashes(legs, PAYMENT_KEY))


def find_skewed_payments(
    legs: DataFrame, multi_leg_payments: DataFrame | None = None
) -> DataFrame:
    """Stage the hashes of payment ids with over `SKEW_THRESHOLD` legs. Pass `multi_leg_payments` to avoid a recount."""
    multi_leg_payments = (
        _find_duplicate_hashes(legs, PAYMENT_KEY)
        if multi_leg_payments is None
        else multi_leg_payments
    )
    return stage_to_parquet(
        multi_leg_payments.filter(col("count") > SKEW_THRESHOLD).select("hash")
    )


def split_singleton_legs(
    legs: DataFrame, multi_leg_payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split legs into those definitely not in `multi_leg_payments` and the rest. No payment appears in both."""
    flagged = add_bloom_filter_flag(
        legs, xxhash64(*PAYMENT_KEY), multi_leg_payments, "shared"
    )
    maybe_multi_leg = is_key_non_null(PAYMENT_KEY) & col("shared")
    return flagged.filter(~maybe_multi_leg).drop("shared"), flagged.filter(
        maybe_multi_leg
    ).drop("shared")


def find_duplicate_ids(legs: DataFrame) -> DataFrame:
    """Stage the hashes of duplicate leg keys. Only these keys can drop an unpaired leg by matching a paired one."""
    return stage_to_parquet(_find_duplicate_hashes(legs, LEG_KEY).select("hash"))


def filter_by_duplicate_ids(legs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep the legs whose key hash is in `repeated` (from `find_duplicate_ids`), including hash collisions."""
    return lookup(legs, repeated, {"hash": xxhash64(*LEG_KEY)}, "semi")


def link_legs(
    legs: DataFrame,
    skewed_payments: DataFrame,
    repeated: DataFrame | None = None,
    singleton_legs: DataFrame | None = None,
) -> DataFrame:
    """Stage labelled legs with pairing columns from one shuffle by payment, reusable by any run over a subset of them.

    The legs of a simple two-leg payment get each other as `partner`. The legs of a larger payment are `undecided`
    if some of them could be paired, as are all legs of `skewed_payments`.

    A leg whose key may be in `repeated` (from `find_duplicate_ids`) is also undecided, along with its candidate
    partner. Decided legs therefore have no duplicate keys and need no comparison against the paired legs.

    `singleton_legs` from `split_singleton_legs` cannot have a partner, so they are staged without a shuffle.
    """
    repeated = find_duplicate_ids(legs) if repeated is None else repeated
    flagged = lookup(
        legs,
        skewed_payments.withColumn("crowded", lit(True)),
        {"hash": xxhash64(*PAYMENT_KEY)},
    )
    flagged = add_bloom_filter_flag(flagged, xxhash64(*LEG_KEY), repeated, "namesake")
    is_unsalted = is_key_non_null(PAYMENT_KEY) & isnull("crowded")
    salt = when(
        ~is_unsalted,
        pmod(F.hash("src_account_number", spark_partition_id()), lit(SKEW_THRESHOLD)),
    )
    payment_window = (
        Window.partitionBy(*PAYMENT_KEY, "salt")
        .orderBy("src_account_number")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    min_account, max_account = (
        agg_func("src_account_number").over(payment_window)
        for agg_func in (F.min, F.max)
    )
    may_pair = (
        is_unsalted
        & (count_if("directed").over(payment_window) >= 2)
        & (min_account < max_account)
    )
    is_simple_pair = (count("*").over(payment_window) == 2) & ~F.max("namesake").over(
        payment_window
    )
    leg_struct = struct("src_account_number", "labels", *LEG_TIMESTAMP_COLUMNS)
    is_first = col("src_account_number") == min_account
    other_leg = when(is_first, last(leg_struct).over(payment_window)).otherwise(
        first(leg_struct).over(payment_window)
    )
    is_undecided = col("namesake") | is_key_non_null(PAYMENT_KEY) & coalesce(
        "crowded", may_pair & ~is_simple_pair, lit(False)
    )
    label_columns = SRC_COLUMNS[1:]
    payload_columns = get_string_columns(legs, but=(*PAYMENT_KEY, *SRC_COLUMNS))
    flagged = flagged.withColumns(
        {"salt": salt, "directed": isnotnull("dst_account_number")}
    )
    # Repartition first so that the leg structs built for the window are not shuffled.
    by_payment = pack_strings(
        pack_strings(flagged, label_columns, "labels"), payload_columns
    ).repartition(*PAYMENT_KEY, "salt")
    linked = by_payment.withColumns(
        {"other": when(may_pair & is_simple_pair, other_leg), "undecided": is_undecided}
    )
    other_label_columns = [f"other_{name}" for name in label_columns]
    linked = unpack_strings(
        linked.withColumn("other_labels", col("other.labels")),
        other_label_columns,
        "other_labels",
    )
    linked = unpack_strings(
        unpack_strings(linked, label_columns, "labels"), payload_columns
    )
    partner_columns = (
        "other.src_account_number",
        *other_label_columns,
        *(f"other.{name}" for name in LEG_TIMESTAMP_COLUMNS),
    )
    partner_fields = (
        col(column).alias(name)
        for column, name in zip(partner_columns, (*DST_COLUMNS, *LEG_TIMESTAMP_COLUMNS))
    )
    partner = when(isnotnull("other"), struct(*partner_fields))
    linked = linked.select(*legs.columns, partner.alias("partner"), "undecided")
    if singleton_legs is not None:
        linked = union_all(
            [
                linked,
                add_bloom_filter_flag(
                    singleton_legs, xxhash64(*LEG_KEY), repeated, "undecided"
                ),
            ]
        )
    return stage_to_parquet(linked, compression=COMPACT_CODEC)


def pair_transactions(
    legs: DataFrame, keep_unidentified: bool = False, repeated: DataFrame | None = None
) -> DataFrame:
    """Return paired legs, plus unpaired legs with only the counterparty's account and BSB.

    An unpaired leg is kept if its id is not among the paired ids. By default this follows SQL `NOT IN` semantics:
    an unpaired leg with a null id is dropped, and if a paired leg has a null id, all unpaired legs are dropped.
    With `keep_unidentified`, missing ids drop no rows: an unpaired leg with a null or empty id is always kept.

    Runs can reuse `legs` from `link_legs` and `repeated` from `find_duplicate_ids`, and then join only undecided legs.
    `KNOWN_OWNER_FLAG_COLUMN` is preserved if present.
    """
    repeated = find_duplicate_ids(legs) if repeated is None else repeated
    linked = (
        legs
        if "partner" in legs.columns
        else link_legs(legs, find_skewed_payments(legs), repeated)
    )
    with_partner = linked.filter(isnotnull("partner"))
    flag_columns = (
        [KNOWN_OWNER_FLAG_COLUMN] if KNOWN_OWNER_FLAG_COLUMN in linked.columns else []
    )
    pairable_legs, unpairable_legs = _split_pairable_legs(
        linked.filter("undecided").select(*LEG_COLUMNS, *flag_columns)
    )
    paired_ids = with_partner.select(*LEG_KEY).union(pairable_legs.select(*LEG_KEY))
    paired_duplicate_ids, (all_keys_non_null,) = run_concurrently(
        linked.sparkSession,
        lambda: stage_to_parquet(
            filter_by_duplicate_ids(pairable_legs.select(*LEG_KEY), repeated).distinct()
        ),
        lambda: paired_ids.agg(F.min(is_key_non_null(LEG_KEY))).first(),
    )
    without_partner = linked.filter(isnull("partner") & ~col("undecided"))
    if keep_unidentified:
        unpaired = lookup(
            unpairable_legs,
            paired_duplicate_ids.filter(col("transaction_id") != ""),
            LEG_KEY,
            "anti",
        )
    else:
        unpaired = not_in(
            unpairable_legs,
            paired_duplicate_ids,
            LEG_KEY,
            lit(all_keys_non_null).cast("boolean"),
        )
        without_partner = (
            without_partner
            if all_keys_non_null is None
            else without_partner.filter(
                is_key_non_null(LEG_KEY) & lit(all_keys_non_null)
            )
        )
    simple_pairs = with_partner.select(
        *PAIRABLE_LEG_COLUMNS,
        *(f"partner.{name}" for name in DST_COLUMNS),
        *flag_columns,
    )
    return union_all(
        to_transaction_schema(df, *flag_columns)
        for df in (simple_pairs, without_partner, pair_legs(pairable_legs), unpaired)
    )


def _split_pairable_legs(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into pairable ones, without their counterparty columns, and the rest, using one staged join."""
    pairable_payments = find_pairable_payments(legs).withColumn("paired", lit(True))
    flagged = stage_to_parquet(
        lookup(
            legs, pairable_payments, PAYMENT_KEY, where=isnotnull("src_account_number")
        ),
        compression=COMPACT_CODEC,
    )
    return flagged.filter("paired").drop("paired", *DST_COLUMNS), flagged.filter(
        isnull("paired")
    ).drop("paired")


def _find_duplicate_hashes(legs: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    hash_counts = (
        without_nulls(legs, *key_columns)
        .groupBy(xxhash64(*key_columns).alias("hash"))
        .count()
    )
    return hash_counts.filter(col("count") > 1)
