"""Pairing a date range processes little data outside the range and matches a full rebuild."""

from __future__ import annotations

from datetime import date

import pytest

from flowledger.sources.ledgers import Ledgers
from flowledger.staging.transactions import Staging
from tests.tables import leg, collect_rows, write_ledgers
from tests.test_pairing_volume import JUNE, MAY, make_two_leg_payments
from tests.test_scale import count_shuffled_rows

DAY_RANGE = (date(2024, 5, 1), date(2024, 5, 31))


def test_date_range_reuses_linked_legs_from_earlier_run(spark, tmp_path):
    staging = Staging(
        Ledgers(
            spark,
            write_ledgers(
                tmp_path, deposit_legs=make_two_leg_payments(500, "2024-05-02")
            ),
        )
    )
    staging.expect(JUNE)
    staging.deposits(MAY)
    assert (
        count_shuffled_rows(
            spark, lambda: staging.deposits_within(JUNE, DAY_RANGE).collect()
        )
        < 100
    )


@pytest.mark.parametrize(
    ("old_id", "amounts"),
    [("own", [-1, 1, 8, 9]), ("reused", [-1, 1, 9]), (None, [-1, 1])],
)
def test_old_payments_are_labelled_only_if_they_affect_date_range(
    spark, tmp_path, monkeypatch, old_id, amounts
):
    old_legs = [
        leg("C", -7, to="D", puid="p", transaction_id=old_id),
        leg("D", 7, to="C", puid="p"),
        *make_two_leg_payments(500),
    ]
    recent_legs = [
        leg("E", 8, "2024-05-02", transaction_id="reused"),
        leg("E", 9, "2024-05-02"),
    ]
    legs = old_legs + recent_legs + make_two_leg_payments(1, "2024-05-02")
    staging = Staging(Ledgers(spark, write_ledgers(tmp_path, deposit_legs=legs)))
    original_label = staging.label
    labelled_counts = []

    def label_spy(df, **options):
        labelled_counts.append(df.count())
        return original_label(df, **options)

    monkeypatch.setattr(staging, "label", label_spy)
    assert collect_rows(
        staging.deposits_within(JUNE, DAY_RANGE), "transaction_amount"
    ) == [(amount,) for amount in amounts]
    assert sum(labelled_counts) <= 6
