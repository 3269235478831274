"""End-to-end CLI tests, from argument parsing to printed output."""

import time

import pytest

from tallyflow.cli import main
from tallyflow.domain.payments import DEMO_CUSTOMERS
from tallyflow.sources.outputs import read_table
from tallyflow.sources.records import PAYMENT_SCHEMA
from tallyflow.streaming.balances import demo_publisher
from tests.samples import TEXT_LINES, TRANSACTIONS, WORD_COUNTS
from tests.support import (
    deliver,
    create_locations,
    ms_to_datetime,
    numbered,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the printed table rows."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        table_lines = (
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        )
        return [[cell.strip() for cell in row.split("|")[1:-1]] for row in table_lines][
            1:
        ]

    return run_command


def test_publish_stream_snapshot_and_restore(run, tmp_path):
    deliver(
        tmp_path / "payments", [(1, 1, "Ann", 2.5, ms_to_datetime(7))], PAYMENT_SCHEMA
    )
    run("publish --input @payments --output @producer")
    summary = run("stream --balances @producer/log --output @out --checkpoint @saved")
    assert summary == [["balances", "1", "1", "0", "1", "1"]]
    expected_accounts = [["Ann", "1", "2.500000", "7"]]
    assert run("snapshot --output @out --checkpoint @saved") == expected_accounts
    assert run("restore --output @out --checkpoint @new") == expected_accounts


def test_backfill_accepts_line_format_options(run, tmp_path):
    deliver(tmp_path / "lines", numbered(["a;teal", "b;red"]))
    command = "backfill preference-counts --input @lines --output @out --delimiter ; --colors teal"
    assert run(command) == [["teal", "1"]]


def test_plan_output_persists_after_temp_directory_cleanup(spark, run, tmp_path):
    deliver(tmp_path / "data/text_lines.parquet", TEXT_LINES)
    run("plan word_count --data @data --output @out")
    assert (
        dict(collect_sorted_rows(read_table(spark, str(tmp_path / "out"))))
        == WORD_COUNTS
    )


def test_train_accepts_archive_as_input(spark, run, tmp_path):
    deliver(tmp_path / "bank", TRANSACTIONS)
    run("ingest --log bank @bank --output @archive --checkpoint @saved")
    run(
        "train hourly-load --input @archive/log_name=bank --model @model --until 2025-03-10"
    )
    assert read_table(spark, str(tmp_path / "model")).count() == 168


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("stream --output @out --checkpoint @saved", "at least one application"),
        ("snapshot --output @out --checkpoint @mistyped", "nothing has been written"),
        ("restore --output @mistyped --checkpoint @new", "nothing has been written"),
        (
            "watch sessions --input @i --output @o --checkpoint @c --to kafka://h:1/t",
            "no records",
        ),
        ("train next-colors --input @lines --model @model", "needs --until"),
        (
            "backfill word-counts --input @lines --output @out --strict",
            "seq 6: null_value",
        ),
    ],
)
def test_user_errors_exit_nonzero_with_clear_message(
    run, tmp_path, capsys, line, complaint
):
    deliver(tmp_path / "lines", TEXT_LINES)
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err


def test_demo_traffic_passes_strict_backfill(spark, run, tmp_path):
    with demo_publisher(spark, create_locations(tmp_path)).live("1 second"):
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "output/log/version=1").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    accounts = run(
        "backfill account-balances --input @output/log --output @balances --strict"
    )
    assert {name for name, *_ in accounts} == set(DEMO_CUSTOMERS)
