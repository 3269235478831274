"""Tests for stateful aggregation over a stream of synthetic transactions with duplicate deliveries."""

from pathlib import Path
from urllib.parse import urlparse

from tallyflow.plans import accounts
from tallyflow.plans.common import log_path
from tallyflow.streaming.application import Application
from tests.support import deliver, numbered, collect_sorted_rows, transaction


def test_balances_with_declined_transactions_keep_only_per_account_state(
    spark, tmp_path, monkeypatch
):
    records = numbered(transaction("Ann", amount) for amount in (-1, 3, -4, -3, 1))
    deliver(log_path(str(tmp_path), "bank_transactions"), records * 2)
    original_catch_up = Application.catch_up
    checkpoints = []

    def catch_up_with_late_duplicates(application):
        deliver(urlparse(application.at.input).path, records[:2])
        checkpoints.append(Path(urlparse(application.at.checkpoint).path))
        original_catch_up(application)

    monkeypatch.setattr(Application, "catch_up", catch_up_with_late_duplicates)
    assert collect_sorted_rows(accounts.fold_by_key_stream(spark, str(tmp_path))) == [
        ("Ann", 3, 2, 1.0)
    ]
    assert len(checkpoints) == 2
    assert [store.name for store in checkpoints[-1].glob("states/state/*")] == ["0"]
