"""Generate four weeks of synthetic logs with a hot key and duplicate, late and malformed records."""

import random

from tallyflow.domain.preferences import COLORS
from tallyflow.functions.instants import DAY_MS, HOUR_MS, WEEK_MS, epoch_ms
from tallyflow.plans.common import HOLDOUT_START, log_path
from tests.support import deliver, record, transaction

EDGE_CASE_LINES = [None, "", "   ", " a  b ", "echo echo", "tab\tbed\nline", "ÉCHO 🌱"]
EDGE_CASE_CHOICES = [
    None,
    "",
    ",",
    ",red",
    "ann,",
    "ann, red",
    "ann,yellow",
    "ANN,BLUE,more",
]
EDGE_CASE_TRANSACTIONS = [
    None,
    "",
    "{}",
    "[1]",
    '{"name":"Cy","amount":"NaN","time":""}',
]
EDGE_CASE_TRANSACTIONS += [
    '{"name":7,"amount":"1e-7","time":"soon"}',
    transaction(" ", -(10**21), -5),
]
EDGE_CASE_BALANCES = [
    None,
    '{"count":1,"balance":0.30000000000000004,"time":"1969-12-31T23:59:59.9999Z"}',
    '{"time":"2025-01-01T00:00:00Z", "balance":"-1.25E7", "count":"-9223372036854775808"}',
    '{"count":1,"count":2,"balance":1e-9,"time":"2025-01-01T00:00:00.5Z","more":{}}',
    '{"count":1,"balance":1e22,"time":"2025-01-01T00:00:00Z"}',
    '{"count":null,"balance":1,"time":"2025-01-01T00:00:00Z"}',
    '{"count":1,"balance":1,"time":"2025-02-30T00:00:00Z"}',
    '{"count":1,"balance":1',
]


def write_logs(data_dir: str) -> str:
    rng = random.Random(9)

    def sample_user_id() -> int:
        return 0 if rng.random() < 1 / 3 else int(400 * rng.random() ** 2)

    def generate_text_line() -> tuple:
        words = (f"w{int(900 * rng.random() ** 4)}" for _ in range(rng.randint(1, 15)))
        return rng.choice([None, "news", "chat"]), " ".join(words)

    def generate_preference() -> tuple:
        user_id = sample_user_id()
        return (
            None,
            f"User{user_id},{rng.choice([COLORS[user_id % 3]] * 4 + list(COLORS))}",
        )

    def generate_transaction() -> tuple:
        user_id = sample_user_id()
        keys = [f"Name{user_id}"] * 90 + [
            None,
            "",
            f"Name{rng.randrange(400)}",
            f"till{user_id // 2}",
        ]
        sign = -1 if rng.random() < user_id % 4 / 4 else 1
        amount = round(sign * rng.lognormvariate(user_id % 5, 1), 2)
        return rng.choice(keys), transaction(f"Name{user_id}", amount)

    def write_log(
        name: str, pairs: list[tuple], edge_cases: list, n_duplicates: int = 0
    ) -> None:
        pairs = pairs + [(key, value) for value in edge_cases for key in ("odd", None)]
        rng.shuffle(pairs)
        rows = [
            record(index**2, value, key, sent_ms)
            for index, ((key, value), sent_ms) in enumerate(
                zip(pairs, _generate_send_times(rng, len(pairs)))
            )
        ]
        deliver(log_path(data_dir, name), rows + rng.choices(rows, k=n_duplicates))

    long_line = " ".join(f"rare{i}" for i in range(9000))
    write_log(
        "text_lines",
        [generate_text_line() for _ in range(1500)],
        [*EDGE_CASE_LINES, long_line],
    )
    write_log(
        "color_lines", [generate_preference() for _ in range(5000)], EDGE_CASE_CHOICES
    )
    write_log(
        "bank_transactions",
        [generate_transaction() for _ in range(6000)],
        EDGE_CASE_TRANSACTIONS,
        n_duplicates=300,
    )
    write_log("prior_balances", [], EDGE_CASE_BALANCES, n_duplicates=5)
    return data_dir


def _generate_send_times(rng: random.Random, count: int) -> list[int]:
    """Generate ascending timestamps weighted to daytime and weekdays, backdating about 2% by a day."""
    hours = range(4 * 168)
    weights = [
        (4 if 8 <= hour % 24 < 20 else 1) * (2 if hour % 168 < 120 else 1)
        for hour in hours
    ]
    start_ms = epoch_ms(HOLDOUT_START) - 3 * WEEK_MS
    timestamps = (
        start_ms + int((h + rng.random()) * HOUR_MS)
        for h in rng.choices(hours, weights, k=count)
    )
    return [
        timestamp - DAY_MS * (rng.random() < 0.02) for timestamp in sorted(timestamps)
    ]
