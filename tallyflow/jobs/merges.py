"""Bootstrap tables from a previous system's state and merge in new input incrementally.

The result is a keyed table at `<output>/table`. A row's `outcome` is 'kept' if unchanged since the
bootstrap, or 'inserted' or 'updated' by the last load that modified it. Loads are idempotent: each
commits the `seq` of its valid records as a receipt along with its changes, so fully or partially
replayed input counts once. A load reads only the receipts in its own `seq` range and shuffles only
the rows matching its keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.domain import balances, counts, transactions, words
from tallyflow.operators.dedupe import deduplicate_records
from tallyflow.operators.screening import (
    QUARANTINE_SCHEMA,
    filter_accepted,
    filter_rejected,
    prune_raw_columns,
)
from tallyflow.sources.outputs import KeyedTable, Log, anti_join_by_id, write_table
from tallyflow.sources.records import (
    WIRE_RECORD_SCHEMA,
    read_log,
    ensure_min_partitions,
)
from tallyflow.sources.scratch import cached, materialize


def balance_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of account balances."""
    return KeyedTable(
        spark, f"{output}/table", f"{balances.BALANCE_SCHEMA}, outcome STRING", ["name"]
    )


def take_over_balances(spark: SparkSession, source: str, output: str) -> None:
    """Bootstrap the balance table from the latest valid balance record of each open account."""
    records = balances.validate_balances(ensure_min_partitions(read_log(spark, source)))
    with cached(
        prune_raw_columns(records, "name", "n", "balance", "time_ms")
    ) as validated:
        initial_state = balances.closing_balances(validated)
        _bootstrap_table(balance_table(spark, output), initial_state, validated, output)


def merge_transactions(spark: SparkSession, source: str, output: str) -> None:
    """Merge unprocessed transactions into the balance table."""
    table = balance_table(spark, output)
    log = read_log(spark, source)
    records = transactions.validate_and_deduplicate(
        ensure_min_partitions(log), *balances.INPUT_COLUMNS
    )
    validated = materialize(anti_join_by_id(records, table.receipts(), "seq", ids=log))
    totals = balances.account_balances(filter_accepted(validated))
    _merge(table, totals, validated, output, sums=["n", "balance"], maxima=["time_ms"])


def word_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of word counts."""
    return KeyedTable(
        spark, f"{output}/table", "word STRING, n BIGINT, outcome STRING", ["word"]
    )


def take_over_word_counts(
    spark: SparkSession, source: str, output: str, topic: str = "words"
) -> None:
    """Bootstrap the word count table from the latest valid wire record of each word in `topic`."""
    records = read_log(spark, source, WIRE_RECORD_SCHEMA).filter(
        F.col("topic") == topic
    )
    validated = counts.validate_counts(records)
    initial_state = counts.current_counts(
        filter_accepted(validated), "word", "seq"
    ).select("word", "n")
    _bootstrap_table(word_table(spark, output), initial_state, validated, output)


def merge_lines(spark: SparkSession, source: str, output: str) -> None:
    """Merge counts from unprocessed lines into the word count table."""
    table = word_table(spark, output)
    lines = read_log(spark, source)
    # Check for overlap with earlier loads using only IDs, so the text is joined only when needed.
    new_ids = materialize(anti_join_by_id(lines.select("seq"), table.receipts(), "seq"))
    if new_ids.count() < lines.count():
        lines = materialize(lines.join(new_ids, "seq", "left_semi"))
    totals = words.count_words(words.tokenize(ensure_min_partitions(lines)))
    _merge(table, totals, words.screen_lines(lines), output, sums=["n"], maxima=[])


def _bootstrap_table(
    table: KeyedTable, initial_state: DataFrame, validated: DataFrame, output: str
) -> None:
    if table.has_receipt(0):
        raise ValueError(
            f"{output} was started without opening values; they cannot be added now"
        )
    write_table(
        deduplicate_records(filter_rejected(validated)), f"{output}/opening_quarantine"
    )
    table.upsert(initial_state.withColumn("outcome", F.lit("kept")), version=0)


def _merge(
    table: KeyedTable,
    totals: DataFrame,
    validated: DataFrame,
    output: str,
    sums: list[str],
    maxima: list[str],
) -> None:
    if not filter_rejected(validated).isEmpty():
        quarantine = Log(
            validated.sparkSession, f"{output}/quarantine", QUARANTINE_SCHEMA
        )
        quarantine.append_missing(filter_rejected(validated), "seq")
    if filter_accepted(validated).isEmpty():
        return

    version = table.next_version()
    totals = materialize(totals)
    matched = table.lookup(
        totals.select(*table.keys), before=version, at_most=totals.count()
    )
    existing = matched.select(*table.keys, F.struct(*sums, *maxima).alias("old"))
    old = F.col("old")
    changes = totals.join(existing, table.keys, "left").select(
        *table.keys,
        *((F.col(name) + F.coalesce(old[name], F.lit(0))).alias(name) for name in sums),
        *(F.greatest(name, old[name]).alias(name) for name in maxima),
        F.when(old.isNull(), "inserted").otherwise("updated").alias("outcome"),
    )
    table.upsert(changes, version, receipt=filter_accepted(validated).select("seq"))
