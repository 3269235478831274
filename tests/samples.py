"""Small synthetic logs with manually verified results, shared by the batch and streaming tests."""

from tests.support import numbered

TEXT_LINES = numbered(
    ["Hello Spark", "hello  spark ", " hello,", "", "   ", "a\tb\nc", None]
)
WORD_COUNTS = {"": 3, "hello": 2, "spark": 2, "hello,": 1, "a\tb\nc": 1}

PREFERENCE_LINES = numbered(
    [
        "Ann,Red",
        "bob,green",
        "ANN,blue",
        "bob,yellow",
        "nocomma",
        "cy, red",
        "dee,blue,extra",
        ",green",
        "ann,blue",
        "eve,,red",
        "ann,,",
        ",",
        None,
    ]
)
PREFERENCE_CHANGES = [
    (0, 1, "red", 1),
    (1, 1, "green", 1),
    (2, -1, "red", 0),
    (2, 1, "blue", 1),
    (6, 1, "blue", 2),
    (7, 1, "green", 2),
    (8, -1, "blue", 1),
    (8, 1, "blue", 2),
]

TRANSACTIONS = numbered(
    [
        '{"name":"Ann","amount":1.25,"time":"2024-01-01T00:00:02.123999Z"}',
        '{"name":"Ann","amount":2.5,"time":"2024-01-01T00:00:01Z"}',
        '{"name":"ann","amount":"4.0","time":"2024-01-01T00:00:03Z"}',
        '{"amount":9,"time":"2024-01-01T00:00:04Z"}',
        '{"name":"","amount":9,"time":"2024-01-01T00:00:04Z"}',
        None,
        '{"name":"Bo","amount":-0.125,"time":"1969-12-31T23:59:59Z"}',
        '{"name":"Cy","amount":1,"time":"soon"}',
    ]
)
BALANCE_RECORDS = [
    (0, "Ann", '{"count":1,"balance":1.25,"time":"2024-01-01T00:00:02.123Z"}'),
    (1, "Ann", '{"count":2,"balance":3.75,"time":"2024-01-01T00:00:02.123Z"}'),
    (2, "ann", '{"count":1,"balance":4.0,"time":"2024-01-01T00:00:03Z"}'),
    (6, "Bo", '{"count":1,"balance":-0.125,"time":"1970-01-01T00:00:00Z"}'),
    (7, "Cy", '{"count":1,"balance":1.0,"time":"2025-03-03T11:06:40Z"}'),
]
