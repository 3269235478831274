"""The command line: `python -m tallyflow --help`."""

import argparse
import inspect
import signal
import threading
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyflow.domain.preferences import COLORS, LineFormat
from tallyflow.jobs import backfills, merges, publishing, training
from tallyflow.operators.screening import FatalRecordError
from tallyflow.operators.upserts import compact_log
from tallyflow.plans import all_plans
from tallyflow.session import get_spark_session
from tallyflow.sources.broker import Topic
from tallyflow.sources.files import Folder
from tallyflow.sources.outputs import write_table
from tallyflow.sources.records import read_log
from tallyflow.sources.scratch import scratch_scope
from tallyflow.streaming import accounts, archive, balances, preferences, upserts, words
from tallyflow.streaming.application import Application, Locations, catch_up, run_until
from tallyflow.streaming.pairing import CheckpointMismatch
from tallyflow.streaming.suite import APPLICATION_NAMES, Suite

BACKFILLS = {
    "word-counts": backfills.word_counts,
    "preference-counts": backfills.preference_counts,
    "current-preferences": backfills.current_preferences,
    "preference-changelog": backfills.preference_changelog,
    "typed-transactions": backfills.typed_transactions,
    "account-balances": backfills.account_balances,
    "balance-changelog": backfills.balance_changelog,
    "daily-statements": backfills.daily_statements,
}
MERGES = {
    "balances": (
        merges.take_over_balances,
        merges.merge_transactions,
        merges.balance_table,
    ),
    "words": (merges.take_over_word_counts, merges.merge_lines, merges.word_table),
}
MODELS = {
    "account-segments": training.account_segments,
    "text-subjects": training.text_subjects,
}
PREDICTORS = {"next-colors": training.next_colors, "hourly-load": training.hourly_load}
STREAMING_APPS = {
    "payments": balances.payment_publisher,
    "dedupe": archive.deduplicator,
    "mirror": upserts.table_mirror,
    "groups": upserts.group_counter,
    "leaderboard": words.leaderboard,
    "frequent-words": words.frequent_word_tracker,
    "weekly-updates": words.weekly_updates,
    "choices": preferences.choice_feed,
    "retractions": preferences.retraction_publisher,
    "hourly-totals": accounts.hourly_totals,
    "sessions": accounts.session_keeper,
    "overdrafts": accounts.overdraft_watch,
    "activity": accounts.activity_tracker,
}
# The watchers whose output is keyed records, and so can go to a topic.
PUBLISHERS = ("payments", "dedupe", "groups", "choices")

Arguments = argparse.Namespace


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume any of the word, preference and balance applications side by side."""
    given = vars(args)
    places = {
        name: Locations(
            given[name], *_app_paths(args, name), given[f"{name}_to"], args.batch_bytes
        )
        for name in APPLICATION_NAMES
        if given[name]
    }
    suite = Suite(spark, places, args.strict, _line_format(args))
    _run_applications(suite.applications, args.every)
    return suite.statement()


def snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the accounts in the balance application's store."""
    store = balances.account_store(
        spark, Locations(None, *_app_paths(args, "balances"))
    )
    _require_exists(store.folder)
    return store.read()


def restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Prepare a new checkpoint for the balance application from its published changelog."""
    at = Locations(None, *_app_paths(args, "balances"))
    _require_exists(balances.balance_log(spark, at).folder)
    return balances.restore_accounts(spark, at)


def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repair quarantined transactions and publish them again; show those beyond repair."""
    at = Locations(None, *_app_paths(args, "balances"))
    _require_exists(balances.balance_log(spark, at).folder)
    return balances.replay_quarantine(spark, at, args.to)


def compact_choices(spark: SparkSession, args: Arguments) -> None:
    """Cut the preference application's log of choices down for new readers, even while it runs."""
    at = Locations(None, *_app_paths(args, "preferences"))
    _require_exists(preferences.choice_log(spark, at).folder)
    preferences.compact_choices(spark, at)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run or resume one of the further streaming applications."""
    at = Locations(args.input, args.output, args.checkpoint, args.to, args.batch_bytes)
    _run_applications([STREAMING_APPS[args.name](spark, at)], args.every)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append raw logs to an archive by log and day."""
    inputs = {name: _source(source) for name, source in args.log}
    archiver = archive.archiver(
        spark, inputs, args.output, args.checkpoint, args.batch_bytes
    )
    _run_applications([archiver], args.every)


def demo(spark: SparkSession, args: Arguments) -> None:
    """Publish synthetic transactions until interrupted."""
    at = Locations(None, args.output, args.checkpoint, args.to)
    _run_applications([balances.demo_publisher(spark, at, args.rate)], "1 second")


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild a table from a whole stored log."""
    job = BACKFILLS[args.name]
    reads_lines = "line_format" in inspect.signature(job).parameters
    options = {"line_format": _line_format(args)} if reads_lines else {}
    return job(spark, args.input, args.output, args.strict, **options)


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish stored payments to a transaction log, each once."""
    return publishing.publish_payments(spark, args.input, args.output)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add new input to a stored table, optionally taking over a predecessor's records first."""
    take_over, add, table = MERGES[args.name]
    if args.opening:
        take_over(spark, args.opening, args.output)
    add(spark, args.input, args.output)
    return table(spark, args.output).read()


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write an upsert log cut down to each key's last record."""
    return write_table(compact_log(read_log(spark, args.input)), args.output)


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn a model from a whole stored log, save it, and apply it."""
    if args.name in PREDICTORS:
        result = PREDICTORS[args.name](spark, args.input, args.model, args.until)
    else:
        result = MODELS[args.name](spark, args.input, args.model)
    return write_table(result, args.output) if args.output else result


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made plan on a folder of logs."""
    result = all_plans()[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyflow")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, *folders: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        title = run.__name__.replace("_", "-")
        sub = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="PATH")
        return sub

    streaming = command(stream, "output", "checkpoint")
    for name in APPLICATION_NAMES:
        streaming.add_argument(
            f"--{name}", type=_source, metavar="INPUT", help="path or topic"
        )
        streaming.add_argument(f"--{name}-to", type=Topic.parse, metavar="TOPIC")
    command(snapshot, "output", "checkpoint")
    command(restore, "output", "checkpoint")
    replaying = command(replay, "output", "checkpoint")
    replaying.add_argument("--to", required=True, type=_source, help="path or topic")
    command(compact_choices, "output", "checkpoint")
    watching = command(watch, "output", "checkpoint", names=list(STREAMING_APPS))
    watching.add_argument("--input", required=True, type=_source, help="path or topic")
    watching.add_argument(
        "--to", type=Topic.parse, metavar="TOPIC", help=", ".join(PUBLISHERS)
    )
    ingesting = command(ingest, "output", "checkpoint")
    ingesting.add_argument(
        "--log", required=True, action="append", nargs=2, metavar=("NAME", "INPUT")
    )
    traffic = command(demo, "output", "checkpoint")
    traffic.add_argument(
        "--rate", type=int, default=100, help="transactions per second"
    )
    traffic.add_argument("--to", type=Topic.parse, metavar="TOPIC")
    backfilling = command(backfill, "input", "output", names=list(BACKFILLS))
    command(publish, "input", "output")
    command(merge, "input", "output", names=list(MERGES)).add_argument(
        "--opening", metavar="PATH"
    )
    command(compact, "input", "output")
    learning = command(train, "input", "model", names=[*MODELS, *PREDICTORS])
    learning.add_argument(
        "--until", type=_moment, metavar="UTC_TIME", help="end of training data"
    )
    planning = command(plan, "data", names=list(all_plans()))

    for sub in (learning, planning):
        sub.add_argument("--output", metavar="PATH", help="keep the result as a table")
    for sub in (streaming, watching, ingesting):
        sub.add_argument(
            "--every", metavar="INTERVAL", help='keep running, e.g. "10 seconds"'
        )
        sub.add_argument(
            "--batch-bytes", type=int, metavar="N", help="input size per batch"
        )
    for sub in (streaming, backfilling):
        sub.add_argument("--strict", action="store_true", help="stop at a fatal record")
        sub.add_argument("--delimiter", default=",", help="of preference lines")
        sub.add_argument(
            "--colors", nargs="+", default=COLORS, help="that users may choose"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is stream and not any(
        getattr(args, name) for name in APPLICATION_NAMES
    ):
        parser.error("name the input of at least one application")
    if args.run is train and args.name in PREDICTORS and args.until is None:
        parser.error(f"{args.name} needs --until")
    if args.run is watch and args.to and args.name not in PUBLISHERS:
        parser.error(f"{args.name} has no records to send to a topic")
    spark = get_spark_session()
    with scratch_scope(spark):
        try:
            result = args.run(spark, args)
        except (CheckpointMismatch, FatalRecordError, FileNotFoundError) as problem:
            parser.exit(1, f"{parser.prog}: {problem}\n")
        if result is not None:
            result.show(truncate=60)


def _source(text: str) -> str | Topic:
    return Topic.parse(text) if text.startswith("kafka://") else text


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _require_exists(folder: Folder) -> None:
    if not folder.exists():
        raise FileNotFoundError(f"nothing has been written to {folder.path}")


def _line_format(args: Arguments) -> LineFormat:
    return LineFormat(args.delimiter, args.colors)


def _app_paths(args: Arguments, name: str) -> tuple[str, str]:
    """Each main application has a folder of its own under the output and the checkpoint."""
    return f"{args.output}/{name}", f"{args.checkpoint}/{name}"


def _run_applications(
    applications: Sequence[Application], interval: str | None
) -> None:
    """Catch up once or, given an interval, go on until the process is asked to end."""
    if interval is None:
        catch_up(applications)
        return
    stop = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stop.set())
    run_until(stop, applications, interval)
