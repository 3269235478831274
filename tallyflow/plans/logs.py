"""Plans that span the three input logs: archiving, data quality and running all applications."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import quality
from tallyflow.domain.quality import INPUT_LOGS, InputLog
from tallyflow.plans.common import (
    NUM_DELIVERIES,
    in_any_order,
    load,
    load_to_parse,
    create_locations,
    build_and_run,
    run_replays,
)
from tallyflow.sources.outputs import write_table
from tallyflow.sources.replay import Replay
from tallyflow.sources.scratch import create_scratch_folder
from tallyflow.streaming import archive
from tallyflow.streaming.suite import Suite


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records rejected by each application to a quarantine table."""
    rejected_df = _union_log_reports(spark, data_dir, quality.bad_records)
    quarantine_df = write_table(
        rejected_df,
        create_scratch_folder(spark, "quarantine"),
        partition_by=["log_name"],
    )
    return quarantine_df.select("log_name", "seq", "reason", "record_value")


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log passes strict validation, and its first fatal record if not."""
    return _union_log_reports(spark, data_dir, quality.strict_report)


def log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, duplicate deliveries and rejected records for each log."""
    return _union_log_reports(spark, data_dir, quality.hourly_health)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 1% of each application's load."""
    return _union_log_reports(spark, data_dir, quality.hot_keys)


def record_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three logs into an archive partitioned by log and day, and read it back."""
    log_dfs = {log.name: load(spark, data_dir, log.name) for log in INPUT_LOGS}
    replays = {
        name: Replay.in_log_order(df, NUM_DELIVERIES) for name, df in log_dfs.items()
    }
    inputs = {name: replay.inbox for name, replay in replays.items()}
    output = create_scratch_folder(spark, "archive")
    checkpoint = create_scratch_folder(spark, "checkpoint")
    run_replays(archive.archiver(spark, inputs, output, checkpoint), *replays.values())
    return _with_record_ms(archive.read_archive(spark, output)).select(
        "log_name", "seq", "record_key", "record_value", "record_ms", "log_day"
    )


def dedupe_retries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream and return the output log."""
    locations = build_and_run(
        spark, archive.deduplicator, in_any_order(spark, data_dir, "bank_transactions")
    )
    deduplicated_df = _with_record_ms(
        archive.first_delivery_log(spark, locations).read()
    )
    return deduplicated_df.select("seq", "record_key", "record_value", "record_ms")


def all_applications_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, stop and resume the three applications concurrently, and reconcile record counts."""
    replays = {
        log.application: in_any_order(spark, data_dir, log.name) for log in INPUT_LOGS
    }
    locations = {
        name: create_locations(spark, replay.inbox) for name, replay in replays.items()
    }
    suite = Suite(spark, locations)
    run_replays(suite, *replays.values())
    return suite.statement()


def _union_log_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[InputLog, DataFrame], DataFrame],
) -> DataFrame:
    report_dfs = (
        report(
            log, (load_to_parse if log.has_copies else load)(spark, data_dir, log.name)
        )
        for log in INPUT_LOGS
    )
    return reduce(DataFrame.unionByName, report_dfs)


def _with_record_ms(records: DataFrame) -> DataFrame:
    return records.withColumn("record_ms", F.unix_millis("record_ts"))
