"""Tests for incremental ledger totals. All ledger entries are synthetic."""

from decimal import Decimal

import pytest

from snapsift.errors import IncompleteStoreError
from snapsift.plans.ledger_totals import LedgerTotals
from tests.support import to_multiset, file_states, create_lines_df, march


def make_ledger_line(account, amount):
    return f"1|{account}|{amount}|EUR|booked|2024-03-01|"


def test_totals_reflect_added_and_removed_rows_and_apply_each_day_once(spark, tmp_path):
    prev_df = create_lines_df(
        spark,
        [
            make_ledger_line("a", "1.50"),
            make_ledger_line("a", "1.50"),
            make_ledger_line("b", "9.00"),
            make_ledger_line("", "2.00"),
            "junk",
        ],
    )
    curr_df = create_lines_df(
        spark,
        [
            make_ledger_line("a", "1.50"),
            make_ledger_line("a", "-0.25"),
            make_ledger_line("", "2.00"),
            "junk",
            make_ledger_line("a", "1.5"),
        ],
    )
    ledger = LedgerTotals(spark, str(tmp_path))
    ledger.start(prev_df, march(1))
    ledger.store_changes(prev_df, curr_df, march(1), march(2))
    ledger.store_changes(curr_df, curr_df, march(2), march(3))
    with pytest.raises(IncompleteStoreError):
        ledger.apply(march(3))

    ledger.apply(march(2))
    assert to_multiset(ledger.report()) == to_multiset(
        [
            ("a", "EUR", 1, 1, Decimal("-1.75"), 2, Decimal("1.25")),
            ("b", "EUR", 0, 1, Decimal("-9"), 0, Decimal("0")),
            ("", "EUR", 0, 0, Decimal("0"), 1, Decimal("2")),
        ]
    )
    assert to_multiset(ledger.quarantine(march(2)).read()) == to_multiset(
        [(make_ledger_line("a", "1.5"), 1)]
    )

    states_after_apply = file_states(tmp_path)
    ledger.start(curr_df, march(2))
    ledger.apply(march(2))
    assert file_states(tmp_path) == states_after_apply
