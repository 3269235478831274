"""Tests for reading the balance changelog produced from synthetic transactions."""

from decimal import Decimal

from tallyflow.domain import balances
from tallyflow.plans.balances import exactly_once_output
from tallyflow.plans.common import log_path
from tests.support import (
    deliver,
    create_dataframe,
    numbered,
    collect_sorted_rows,
    transaction,
)


def test_changelog_is_complete_after_crash_and_read_without_from_json(
    spark, tmp_path, capsys
):
    records = numbered(transaction("Ann", -1.5, time_ms) for time_ms in range(4))
    deliver(log_path(str(tmp_path), "bank_transactions"), records * 2)
    changelog_df = exactly_once_output(spark, str(tmp_path))
    assert collect_sorted_rows(changelog_df) == [
        (seq, "Ann", seq + 1, -1.5 * (seq + 1), seq) for seq in range(4)
    ]
    changelog_df.explain()
    assert "from_json" not in capsys.readouterr().out


def test_extreme_balances_round_trip_without_precision_loss(spark):
    rows = [
        (0, '"balance":', 1, Decimal("-0.000001"), 0),
        (1, "Ann", 2**63 - 1, Decimal("9" * 32 + ".999999"), 253_402_300_799_999),
    ]
    encoded_df = balances.encode_balances(
        create_dataframe(spark, rows, f"seq BIGINT, {balances.BALANCE_SCHEMA}")
    )
    decoded_df = balances.decode_balances(encoded_df)
    assert (
        collect_sorted_rows(decoded_df, "seq", "name", "n", "balance", "time_ms")
        == rows
    )
