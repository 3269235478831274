"""Plans on small made-up logs, some records broken on purpose, with rows worked out by hand."""

from datetime import date

import pytest

from tallyflow.functions.instants import HOUR_MS, WEEK_MS
from tallyflow.plans import (
    accounts,
    balances,
    logs,
    preferences,
    records,
    transactions,
    words,
)
from tallyflow.plans.common import log_path
from tests.support import deliver, record, collect_sorted_rows, transaction

BANK_RECORDS = [
    record(1, transaction("Ann", 0.1, 5000), "Ann", 0),
    record(2, transaction("Ann", 0.2, 2000), "ann", 0),
    record(3, '{"name":"Bo","amount":"2.675","time":"soon"}', None, 7),
    record(4, transaction("Cy", 2.675, -1), "Cy", HOUR_MS),
    record(5, '{"name":"Cy"}', "Cy", HOUR_MS),
    record(6, None, None, HOUR_MS),
    record(7, "{", "", HOUR_MS),
]
TEXT_RECORDS = [
    record(1, "a é a", "k", 0),
    record(2, "A", "k", WEEK_MS),
    record(3, None, None, 0),
]
COLOR_PREFERENCES = ["ann,red", "ann,blue", "Ann,Blue", "bo,red", "bo,red", "bo,pink"]
LOGS = {
    "bank_transactions": BANK_RECORDS + BANK_RECORDS[:1],
    "text_lines": TEXT_RECORDS,
    "color_lines": [
        record(seq, line, None, 0) for seq, line in enumerate(COLOR_PREFERENCES)
    ],
    "color_updates": [record(1, "red", "a")] * 2
    + [record(2, "Red", "a"), record(3, None, "a")],
}
BANK_BYTES = [
    sum(len(value or "") for _, _, value, _ in hour_records)
    for hour_records in (BANK_RECORDS[:3], BANK_RECORDS[3:])
]

EXPECTED_ROWS = {
    accounts.top_accounts: [
        (1, "Bo", 1, 2.675),
        (2, "Cy", 1, 2.675),
        (3, "Ann", 2, 0.3),
    ],
    accounts.late_transactions: [(2, "Ann", 2000, 3000)],
    accounts.audit_record_keys: [("Ann", 2, 0, 1, 1), ("Bo", 1, 1, 0, 0)],
    logs.log_health: [
        ("bank_transactions", 0, 3, 1, 1, 0, BANK_BYTES[0]),
        ("bank_transactions", HOUR_MS, 4, 0, 1, 3, BANK_BYTES[1]),
        ("color_lines", 0, 6, 0, 6, 1, 42),
        ("text_lines", 0, 2, 0, 1, 1, 6),
        ("text_lines", WEEK_MS, 1, 0, 0, 0, 1),
    ],
    logs.strict_validation: [
        ("bank_transactions", 7, 1, 2, 5, "bad_amount", False),
        ("color_lines", 6, 1, 0, None, None, True),
        ("text_lines", 3, 0, 1, 3, "null_value", False),
    ],
    preferences.preference_transitions: [
        ("blue", "blue", 1, 1, 1.0),
        ("red", "blue", 1, 1, 0.5),
        ("red", "red", 1, 1, 0.5),
    ],
    transactions.extract_json_amount: [
        (1, "found", 0.1),
        (2, "found", 0.2),
        (3, "found", 2.67),
        (4, "found", 2.67),
        (5, "absent", 0.0),
        (6, "absent", 0.0),
        (7, "bad", None),
    ],
    words.update_stream: [
        (date(1969, 12, 29), "a", 2),
        (date(1969, 12, 29), "é", 1),
        (date(1970, 1, 5), "a", 3),
    ],
    balances.reconcile_balances: [
        ("Ann", 2, 0.3, 5000, 0.1 + 0.2, 5000, 0.1 + 0.2 - 0.3)
    ],
    records.filter_allowed: [(1, "a", "red")],
    records.totals_by_key: [("Ann", 2, 0.3), ("Bo", 1, 2.675), ("Cy", 1, 2.675)],
    records.latest_time_by_key: [("Ann", 5000), ("Bo", 7), ("Cy", 0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in LOGS.items():
        deliver(log_path(base_dir, name), rows)
    return base_dir


@pytest.mark.parametrize("plan", EXPECTED_ROWS, ids=lambda plan: plan.__name__)
def test_plan_matches_expected_rows(spark, data_dir, plan):
    assert collect_sorted_rows(plan(spark, data_dir)) == EXPECTED_ROWS[plan]
