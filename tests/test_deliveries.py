"""Tests for deduplication across batches, using synthetic records."""

from pyspark.sql import functions as F

from tallyflow.streaming import accounts
from tallyflow.streaming.deliveries import DeduplicationState
from tests.support import (
    deliver,
    create_dataframe,
    create_locations,
    numbered,
    collect_sorted_rows,
    transaction,
)


def test_state_store_is_updated_per_account_not_per_record(spark, tmp_path):
    locations = create_locations(tmp_path)
    deliver(
        locations.input,
        numbered([transaction("Ann", 1), transaction("Bo", -1)] * 100) * 2,
    )
    with accounts.overdraft_watch(spark, locations).live("0 seconds") as (query,):
        query.processAllAvailable()
        rows_updated = sum(
            state.numRowsUpdated for state in query.recentProgress[0].stateOperators
        )
    assert rows_updated == 2
    assert collect_sorted_rows(
        accounts.alert_log(spark, locations).read(), "seq", "balance"
    ) == [(1, -1)]


def test_deduplicates_by_id_and_variant_regardless_of_lateness(spark, tmp_path):
    dedup_state = DeduplicationState(spark, str(tmp_path))
    seen_rows = set()
    boundary_rows = [(-(2**63), False), (2**63 - 1, False)]
    batches = [
        [(1, True)] * 2 + boundary_rows,
        [],
        *([(seq, False)] for seq in range(6)),
    ]
    for batch_id, rows in enumerate(
        [*batches, [(1, True), (1, False), (2, True), *boundary_rows]]
    ):
        batch_df = create_dataframe(spark, rows, "seq BIGINT, is_faulty BOOLEAN")
        assert collect_sorted_rows(
            dedup_state.admit(batch_df, batch_id, F.col("is_faulty"))
        ) == sorted(set(rows) - seen_rows)
        seen_rows.update(rows)


def test_late_duplicate_lookup_excludes_intervening_ids(spark, tmp_path):
    dedup_state = DeduplicationState(spark, str(tmp_path))
    dedup_state.admit(spark.range(10_000).toDF("seq"), 0)
    batch_df = create_dataframe(spark, [(3,), (9_999,), (10_001,)], "seq BIGINT")
    assert collect_sorted_rows(dedup_state.known_near(batch_df, 1), "seq") == [
        (3,),
        (9_999,),
    ]
