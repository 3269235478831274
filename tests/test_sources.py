"""Tests for logs, tables, scratch folders and Kafka topics on synthetic records, one deliberately corrupt."""

import os
import random
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyflow.sources import outputs
from tallyflow.sources.broker import Topic, from_messages, to_messages
from tallyflow.sources.outputs import KeyedTable, Log, read_table, write_table
from tallyflow.sources.records import read_log
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyflow.streaming.application import Locations
from tallyflow.streaming.archive import deduplicator, first_delivery_log
from tests.support import (
    deliver,
    create_dataframe,
    create_locations,
    ms_to_datetime,
    numbered,
    record,
    collect_sorted_rows,
)


def test_log_append_is_idempotent_per_version(spark, tmp_path):
    log = Log(spark, str(tmp_path / "log"), "id BIGINT")
    assert log.read().isEmpty()
    log.append(spark.range(2), version=0)
    log.append(spark.range(9), version=0)
    log.append_missing(spark.range(3), "id")
    assert collect_sorted_rows(log.read()) == [(0, 0), (1, 0), (2, 1)]
    assert spark.read.parquet(log.folder.path).count() == 3


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "disk on fire").isNull()
    )
    with pytest.raises(Exception, match="disk on fire"):
        write_table(failing_df, path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,), (1,)]
    write_table(spark.range(5, 6), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(5,)]


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MERGE_WIDTH", 3)
    table = KeyedTable(spark, str(tmp_path / "table"), "key STRING, n INT", ["key"])
    rng, snapshots = random.Random(7), [{}]
    for version in range(13):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample("abcdefghij", 3)
        ]
        table.upsert(
            create_dataframe(spark, changes, "key STRING, n INT, is_deleted BOOLEAN"),
            version,
        )
        snapshot = snapshots[-1] | {
            key: None if is_deleted else n for key, n, is_deleted in changes
        }
        snapshots.append({key: n for key, n in snapshot.items() if n is not None})
    for before_version, snapshot in enumerate(snapshots):
        assert collect_sorted_rows(table.read(before_version)) == sorted(
            snapshot.items()
        )

    lookup_keys_df = create_dataframe(spark, [(key,) for key in "aabcz"], "key STRING")
    expected = sorted(item for item in snapshots[-1].items() if item[0] in "abc")
    for broadcast_threshold in (5, 0):
        monkeypatch.setattr(outputs, "BROADCAST_KEYS", broadcast_threshold)
        assert collect_sorted_rows(table.lookup(lookup_keys_df, before=13)) == expected
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    session = Mock(conf=Mock(get={"spark.checkpoint.dir": str(tmp_path)}.get))
    os.makedirs(create_scratch_folder(session, "outside"))
    with scratch_scope(spark):
        os.makedirs(create_scratch_folder(session, "inside"))
    (remaining_folder,) = (tmp_path / "tallyflow").iterdir()
    assert remaining_folder.name.startswith("outside")


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(3).select(F.current_timestamp().cast("double").alias("now"))
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.select("now")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=Mock(return_value=None))
    session = Mock(sparkContext=context, conf=Mock(get=Mock(return_value=None)))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "test")


def test_replay_delivers_all_rows_in_log_order(spark):
    rows = [record(seq**3, "x") for seq in range(60)] * 2
    replay = Replay.in_log_order(create_dataframe(spark, rows), deliveries=3)
    row_counts = []
    while replay.deliver_next():
        delivered_rows = collect_sorted_rows(read_log(spark, replay.inbox))
        assert delivered_rows == sorted(rows)[: len(delivered_rows)]
        row_counts.append(len(delivered_rows))
    assert len(row_counts) == 3 and row_counts[-1] == len(rows)


def test_stream_reads_old_files_and_limits_batch_size(spark, tmp_path):
    locations = create_locations(tmp_path)
    deliver(locations.input, [record(1, "a")])
    deliver(locations.input, [record(2, "b")])
    application = deduplicator(spark, replace(locations, batch_bytes=1))
    application.catch_up()
    deliver(locations.input, [record(3, "c")])
    for path in (tmp_path / "input").iterdir():
        os.utime(path, (0, 0))
    application.catch_up()
    assert collect_sorted_rows(
        first_delivery_log(spark, locations).read(), "version"
    ) == [(0,), (1,), (2,)]


def test_stream_accepts_single_file_input(spark, tmp_path):
    deliver(tmp_path / "input", numbered("ab"))
    (input_file,) = (tmp_path / "input").iterdir()
    locations = Locations(
        str(input_file), str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )
    deduplicator(spark, locations).catch_up()
    assert first_delivery_log(spark, locations).read().count() == 2


def test_topic_is_parsed_from_url():
    # The hosts are placeholders and are never contacted.
    topic = Topic.parse("kafka://one:9092,two:9092/lines?maxOffsetsPerTrigger=500")
    assert topic.consumer_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "lines",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "kafka.isolation.level": "read_committed",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.producer_options["kafka.enable.idempotence"] == "true"
    with pytest.raises(ValueError):
        Topic.parse("kafka://one:9092")


def test_records_round_trip_through_kafka_messages(spark):
    rows = [
        record(-5, "é", "key", 7),
        record(2**62, None, None, 7),
        record(3, "", "", 7),
    ]
    kafka_metadata = {
        "offset": F.lit(0),
        "partition": F.lit(0),
        "timestamp": F.lit(ms_to_datetime(7)),
    }
    messages_df = to_messages(create_dataframe(spark, rows)).withColumns(kafka_metadata)
    assert collect_sorted_rows(from_messages(messages_df)) == sorted(rows)


def test_external_producer_messages_are_ordered_by_offset(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
    )
    messages = [
        (
            None,
            b"third\xff",
            0,
            1,
            ms_to_datetime(0),
            [{"key": "trace", "value": bytes(8)}],
        ),
        (None, b"first", 0, 0, ms_to_datetime(0), None),
        (None, b"second", 1, 0, ms_to_datetime(0), []),
    ]
    decoded = collect_sorted_rows(
        from_messages(create_dataframe(spark, messages, schema)), "seq", "record_value"
    )
    assert [value for _, value in decoded] == ["first", "second", "third\ufffd"]
