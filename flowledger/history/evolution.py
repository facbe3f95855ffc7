"""Analyse how published flows changed across runs.

Each function first reduces the log to one version per key, or per key and run, so a window partition
never has more rows than there were runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from flowledger.flows.dimensions import MEASURES
from flowledger.functions.money import subtract_amounts, total
from flowledger.functions.time import timestamp_literal
from flowledger.history.change_log import (
    DELETED_COLUMN,
    KEY_COLUMNS,
    INSERT_TIME_COLUMN,
    is_live,
    version,
    get_version_sort_columns,
)
from flowledger.operators.joins import all_of
from flowledger.operators.versions import latest
from flowledger.runs import as_utc

REPORT_DIMENSIONS = ("transaction_date", "src_portfolio", "flow_direction")


def compute_totals_as_of(log: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Compute the current report's portfolio totals as of each of `timestamps`, in one pass over the log."""
    timestamps = [timestamp_literal(ts) for ts in sorted(set(map(as_utc, timestamps)))]
    first_visible_at = coalesce(
        *(when(col(INSERT_TIME_COLUMN) <= ts, ts) for ts in timestamps)
    )
    visible_versions = latest(
        log.withColumn("shown_from", first_visible_at).filter(
            col(INSERT_TIME_COLUMN) <= timestamps[-1]
        ),
        [*KEY_COLUMNS, "shown_from"],
        get_version_sort_columns(log),
    ).withColumn(
        "replaced_at",
        lead("shown_from").over(Window.partitionBy(*KEY_COLUMNS).orderBy("shown_from")),
    )
    as_of = col("as_of")
    return (
        visible_versions.filter(is_live())
        .withColumn("as_of", explode(array(*timestamps)))
        .filter(
            (as_of >= col("shown_from"))
            & (isnull("replaced_at") | (as_of < col("replaced_at")))
        )
        .groupBy("as_of", *REPORT_DIMENSIONS)
        .agg(
            count("*").alias("flow_count"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )


def compute_restatements(log: DataFrame) -> DataFrame:
    """Summarise the flows restated or withdrawn since first publication, by day, portfolio and direction."""
    flows = (
        log.groupBy(*KEY_COLUMNS)
        .agg(
            F.min(when(is_live(), version(log))).alias("original"),
            F.max(version(log)).alias("last"),
        )
        .filter(isnotnull("original"))
    )
    is_unchanged = all_of(
        equal_null(f"original.{name}", f"last.{name}") for name in MEASURES
    )
    return flows.groupBy(
        *(col(f"original.{name}").alias(name) for name in REPORT_DIMENSIONS)
    ).agg(
        count("*").alias("flow_count"),
        count_if(is_live("last") & ~is_unchanged).alias("restated_count"),
        count_if(~is_live("last")).alias("withdrawn_count"),
        total("original.transaction_amount").alias("original_amount"),
        total(when(is_live("last"), col("last.transaction_amount"))).alias(
            "current_amount"
        ),
        F.max(f"last.{INSERT_TIME_COLUMN}").alias("last_change"),
    )


def summarise_runs(log: DataFrame) -> DataFrame:
    """Return each run's insert, update, reinsert and delete counts, and the live totals after it.

    The live totals are running sums of each run's net change, so no past state is ever rebuilt.
    """
    previous_version = lag(struct(DELETED_COLUMN, "transaction_amount")).over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(INSERT_TIME_COLUMN)
    )
    changes = latest(
        log, [*KEY_COLUMNS, INSERT_TIME_COLUMN], get_version_sort_columns(log)
    ).withColumn("before", previous_version)
    run_stats = changes.groupBy(col(INSERT_TIME_COLUMN).alias("run_time")).agg(
        count_if(is_live() & isnull("before")).alias("new_count"),
        count_if(is_live() & is_live("before")).alias("updated_count"),
        count_if(is_live() & ~is_live("before")).alias("revived_count"),
        count_if(~is_live()).alias("deleted_count"),
        (count_if(is_live()) - count_if(is_live("before"))).alias("count_change"),
        subtract_amounts(
            total(when(is_live(), col("transaction_amount"))),
            total(when(is_live("before"), col("before.transaction_amount"))),
        ).alias("amount_change"),
    )
    cumulative_window = Window.orderBy("run_time")
    return run_stats.select(
        "run_time",
        "new_count",
        "updated_count",
        "revived_count",
        "deleted_count",
        F.sum("count_change").over(cumulative_window).alias("live_count"),
        F.sum("amount_change").over(cumulative_window).alias("live_amount"),
        "amount_change",
    )
