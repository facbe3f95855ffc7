"""Classify products into portfolios and product groups using a table of overlapping rules.

A rule consists of arms, like the branches of a CASE expression. Each arm has list conditions: `x_in` must
contain the product's attribute `x`, and `x_not_in` must not. The first matching arm of each rule labels
the product, so a product that matches several rules has several labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from flowledger.operators.joins import all_of, lookup
from flowledger.operators.versions import get_earliest_records

LABEL_COLUMNS = ("v0", "portfolio", "product_group")
CLASSIFICATION_COLUMNS = (
    *LABEL_COLUMNS,
    "division_name",
    "funds_type",
    "bu",
    "cost_centre",
    "product_code",
    "sub_product_code",
)

# The product mapping lists this ledger product under different codes than its postings use.
RECODED_LEDGER_PRODUCT = "V2PLUS"
RECODED_PRODUCT_CODES = ("DDA", "V2")


def classify_products(product_mapping: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per product, cost centre and label. Products that match no rule are dropped.

    To avoid a cross join, each arm is indexed by the values of its first non-null `_in` list, and a
    product is joined only to the arms indexed by one of its own attribute values.
    """
    products = _normalise_products(product_mapping)
    conditions = [name for name in rules.columns if name.endswith("_in")]
    in_conditions = [name for name in conditions if not name.endswith("_not_in")]

    def build_index_keys(test: str) -> Column:
        return transform(
            array_distinct(test), lambda value: _build_index_key(test, value)
        )

    wildcard_key = lit("")
    arms = rules.withColumn(
        "entry",
        explode(coalesce(*map(build_index_keys, in_conditions), array(wildcard_key))),
    )
    index_keys = array(
        *(_build_index_key(test, _condition_column(test)) for test in in_conditions),
        wildcard_key,
    )
    matches = lookup(
        products.withColumn("entry", explode(index_keys)),
        arms,
        ["entry"],
        "inner",
        where=all_of(map(_matches_condition, conditions)),
    )
    first_matches = get_earliest_records(
        matches, [*products.columns, "rule_no"], ["arm_id"]
    )
    return first_matches.select(*CLASSIFICATION_COLUMNS).distinct()


def build_portfolio_lookup(classification: DataFrame) -> DataFrame:
    """Build a lookup table from product and cost centre to a transaction's `src` portfolio and product group."""
    return classification.selectExpr(
        "product_code",
        "sub_product_code",
        "cost_centre",
        "portfolio AS src_portfolio",
        "product_group AS src_product_group",
    )


def _normalise_products(product_mapping: DataFrame) -> DataFrame:
    is_recoded = col("psgl_product_code") == RECODED_LEDGER_PRODUCT
    product, sub_product = RECODED_PRODUCT_CODES
    return product_mapping.withColumns(
        {
            "cost_centre": col("profit_centre").cast("string").substr(1, 4),
            "product_code": when(is_recoded, product).otherwise(col("deal_type")),
            "sub_product_code": when(is_recoded, sub_product).otherwise(
                col("deal_subtype")
            ),
        }
    ).drop("profit_centre", "deal_type", "deal_subtype")


def _condition_column(test: str) -> Column:
    return col(test.removesuffix("_in").removesuffix("_not"))


def _build_index_key(test: str, value: Column) -> Column:
    return concat(lit(f"{test}="), value)


def _matches_condition(test: str) -> Column:
    """Evaluate a list condition. A null list matches everything; a null attribute fails any non-null list."""
    value = _condition_column(test)
    is_in_list = coalesce(array_contains(test, value), lit(False))
    return isnull(test) | (
        value.isNotNull() & ~is_in_list if test.endswith("_not_in") else is_in_list
    )
