"""Tests for strict JSON parsing and serialization, using Python's json module as the reference."""

import json
import random

from pyspark.sql import functions as F

from tallyflow.functions.json_text import (
    is_string,
    json_members,
    json_string,
    scalar_text,
)
from tests import model
from tests.support import create_dataframe, collect_sorted_rows

FIELD_NAMES = ("name", "amount")

# Synthetic payloads, many of them deliberately malformed.
EDGE_CASES = [
    '{"name":"Ann","amount":1.50}',
    '{"name":"a,","amount":"}"}',
    '{"name":"amount","amount":"name"}',
    '{"name":true,"amount":null}',
    '{"name":"null","amount":"[1]"}',
    '{"name":":x", "amount":"{}"}',
    '{"name":"🌱","amount":-0}',
    ' {\n"amount" : 12345678901234567.1234567 ,\t"name" : 1E+3 }\r\n',
    r'{"n\u0061me":"\"A\\\" \u00e9\ud83c\udf31\/","amount":1}',
    '{"name":"first","amount":1,"name":"last","amount":null}',
    '{"fee":{"name":"inner","amount":[1,{"a":"b:c"},"}"]},"name":[2],"amount":{}}',
    '{"Name":"Ann","_corrupt_text":"x"}',
    '{"_end_of_text":"_end_of_text"} and more',
    '{"deep":' + "[" * 300 + "]" * 300 + ',"name":"Ann"}',
    '{"memo":"' + 'a\\"' * 50_000 + '","name":"Ann"}',
    "{" + '"a":[],' * 20_000 + '"name":"Ann"}',
    "{}",
    " { } ",
    "{}{}",
    "{,}",
    '{"name":"Ann"} x',
    '{"name":"Ann"}}',
    '{"name":"Ann"},{"name":"Bo"}',
    '{"name":"Ann",}',
    '{"name":{"a":1}',
    '{"name":"Ann","amount":1}\x0b',
    '\ufeff{"name":"Ann"}',
    '{"name":"tab\there","amount":1}',
    r'{"name":"a\x,"amount":1}',
    r'{"other":"\x","name":"Ann"}',
    '{"name":"Ann","amount":01}',
    '{"name":"Ann","amount":1.}',
    '{"name":"Ann","amount":+1}',
    '{"name":"Ann","amount":NaN}',
    '{"name":"Ann","other":[Infinity]}',
    '{"name":truex}',
    '{"name":"Ann"/* note */}',
    "{'name':'Ann'}",
    '{name:"Ann"}',
    "{1:2}",
    '[{"name":"Ann"}]',
    '"Ann"',
    "null",
    "",
    " ",
    None,
]


def assert_matches_python_parser(spark, texts):
    members = json_members(F.col("text"), FIELD_NAMES)
    parsed_df = create_dataframe(
        spark, enumerate(texts), "id INT, text STRING"
    ).withColumn("members", members)
    check_columns = [F.col("members").isNotNull()]
    for name in FIELD_NAMES:
        member = F.col("members")[name]
        check_columns += [
            member.isNotNull(),
            is_string(member).eqNullSafe(True),
            scalar_text(member),
        ]
    for index, *actual in collect_sorted_rows(parsed_df.select("id", *check_columns)):
        reference = model.parse_strict_json_object(texts[index])
        expected = [reference is not None]
        for name in FIELD_NAMES:
            value = (reference or {}).get(name)
            expected += [
                name in (reference or {}),
                type(value) is str,
                model.scalar(value),
            ]
        assert actual == expected, texts[index]


def test_grammar_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASES)


def test_fuzzed_payloads_match_python_parser(spark):
    rng = random.Random(0)
    seed_texts = [
        text for text in EDGE_CASES if text and len(text) < 200 and r"\ud" not in text
    ]
    texts = []
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]:,"\\ 0.e-'])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        texts.append(text)
    assert_matches_python_parser(spark, texts)


def test_json_string_escapes_only_required_characters(spark):
    texts = [
        "",
        "plain é/🌱\u2028\x7f",
        'say "\\n"',
        "".join(map(chr, range(0x21))),
        chr(0x2029),
    ]
    df = create_dataframe(spark, [(text,) for text in [*texts, None]], "text STRING")
    serialized = dict(
        collect_sorted_rows(df.select("text", json_string(F.col("text"))))
    )
    separator_escapes = {code: json.dumps(chr(code))[1:-1] for code in (0x2028, 0x2029)}
    expected = (
        json.dumps(text, ensure_ascii=False).translate(separator_escapes)
        for text in texts
    )
    assert serialized == {None: None} | dict(zip(texts, expected))
