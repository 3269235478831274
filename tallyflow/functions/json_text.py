"""Strict parsing and lossless serialization of flat JSON objects.

`from_json` does the parsing, but alone it is too lenient for monetary data: it ignores text after
the closing brace, converts numbers via double, and cannot distinguish a missing field from a null
one or the string "[1]" from an array. `json_members` preprocesses the text to avoid these problems.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyflow.functions.binding import let
from tallyflow.functions.numbers import JSON_NUMBER

_WHITESPACE = r"[ \t\n\r]*+"
_LITERAL = rf"{JSON_NUMBER}|true|false|null"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_SIMPLE_VALUE = rf'(?:"[^"\\\x00-\x1f]*+"|{_LITERAL})'

# Skips to the next field whose value is a string (groups 2 and 3) or a literal (group 4).
_NEXT_SCALAR = (
    rf'\G((?:"{_STRING_BODY}"|[^":]++|:(?={_WHITESPACE}[\[{{]))*+)'
    rf'(?:(:){_WHITESPACE}"({_STRING_BODY})"|:{_WHITESPACE}({_LITERAL}))'
)

# A token is a single- or double-quoted string, an unquoted field name with its colon, or other text.
_BARE_NAME = r"[\p{L}\p{N}_$]++"
_LENIENT_TOKEN = rf"""(?s)"{_STRING_BODY}"|'(?:[^'\\]++|\\.)*+'|{_BARE_NAME}(?:{_WHITESPACE}:)?|['"].*+|."""

_SENTINEL_FIELD = "_end_of_text"
_CORRUPT_RECORD_FIELD = "_corrupt_text"
_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def json_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct; null unless `text` is one strict JSON object.

    Strings are unescaped and wrapped in double quotes. Numbers, booleans and nulls are kept
    verbatim, nested values are returned as JSON, and missing fields are null. For duplicate keys,
    the last value is used.

    Fast path: text with exactly these fields in this order, without spaces or escapes, is matched
    by a single regex and split into substrings, which takes a third of the time of parsing it.
    """
    pattern = ",".join(rf'"\Q{name}\E":{_SIMPLE_VALUE}' for name in names)
    is_compact = text.rlike(rf"\A\{{{pattern}\}}\z")
    return F.when(is_compact, _extract_members_by_regex(text, names)).otherwise(
        _parse_members(text, names)
    )


def normalize_json_quotes(text: Column, names: Sequence[str]) -> Column:
    """Convert lenient JSON to strict quoting, leaving valid parts, including numbers, verbatim.

    Single-quoted strings and unquoted field names are double-quoted. For fields in `names`, an
    array containing a single scalar is unwrapped.
    """

    def normalize_token(token: Column) -> Column:
        body = F.substring(token, 2, F.length(token) - 2)
        # Consume escapes as pairs so that a backslash before a quote is handled correctly.
        unescaped = F.regexp_replace(body, r"(?s)\\(')|(\\.)", "$1$2")
        escaped = F.regexp_replace(unescaped, rf'(?s)\G({_STRING_BODY})"', r'$1\\"')
        return F.when(
            token.rlike(r"(?s)\A'(?:[^'\\]++|\\.)*+'\z"), quoted(escaped)
        ).otherwise(
            F.regexp_replace(token, rf"\A({_BARE_NAME}){_WHITESPACE}:\z", '"$1":')
        )

    tokens = F.regexp_extract_all(text, F.lit(_LENIENT_TOKEN), 0)
    key_pattern = rf'"(?:{"|".join(map(re.escape, names))})"{_WHITESPACE}:{_WHITESPACE}'
    array_pattern = rf'({key_pattern})\[{_WHITESPACE}("{_STRING_BODY}"|{_LITERAL}){_WHITESPACE}\]|("{_STRING_BODY}")'
    return F.regexp_replace(
        F.array_join(F.transform(tokens, normalize_token), ""), array_pattern, "$1$2$3"
    )


def is_string(field: Column) -> Column:
    """Return whether a field from `json_members` holds a JSON string."""
    return field.startswith('"')


def scalar_text(field: Column) -> Column:
    """Return the text of a string, number or boolean field, or null for any other type."""
    is_nested = field.startswith("{") | field.startswith("[")
    return F.when(is_string(field), F.substring(field, 2, F.length(field) - 2)).when(
        ~is_nested & (field != "null"), field
    )


def json_string(text: Column) -> Column:
    """Encode a JSON string, escaping only quotes, backslashes, control codes and line separators."""
    escaped = text
    for character in ["\\", '"', "\u2028", "\u2029", *map(chr, range(0x20))]:
        escaped = F.replace(
            escaped, F.lit(character), F.lit(json.dumps(character)[1:-1])
        )
    body = F.when(text.rlike(r'["\\\x00-\x1f\x{2028}\x{2029}]'), escaped).otherwise(
        text
    )
    return quoted(body)


def quoted(text: Column) -> Column:
    """Wrap text in double quotes to form a JSON string. The text must not need escaping."""
    return F.concat(F.lit('"'), text, F.lit('"'))


def json_object(**fields: Column) -> Column:
    """Build a compact JSON object from already serialized values, writing nulls as `null`."""
    parts = [
        F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")))
        for name, value in fields.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _extract_members_by_regex(text: Column, names: Sequence[str]) -> Column:
    tails = [F.substring_index(text, f'"{name}":', -1) for name in names]
    values = [
        F.substring_index(tail, f',"{next_name}":', 1)
        for tail, next_name in zip(tails, names[1:])
    ]
    values.append(F.rtrim(tails[-1], F.lit("}")))
    return F.struct(*(value.alias(name) for value, name in zip(values, names)))


def _parse_members(text: Column, names: Sequence[str]) -> Column:
    # Quote literals to preserve their digits, and tag actual strings with a leading colon.
    nonempty = F.regexp_replace(text, rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}", '{"":0}')
    tagged = F.regexp_replace(nonempty, _NEXT_SCALAR, '$1:"$2$3$4"')
    # Detect trailing text: the untagged sentinel is only parsed if the last brace closes the object.
    with_sentinel = F.regexp_replace(
        tagged, rf"\}}{_WHITESPACE}\z", f',"{_SENTINEL_FIELD}":"{_SENTINEL_FIELD}"}}'
    )
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*names, _SENTINEL_FIELD, _CORRUPT_RECORD_FIELD)
        ]
    )

    def untag(value: Column) -> Column:
        return F.when(
            value.startswith(":"), quoted(F.substr(value, F.lit(2)))
        ).otherwise(value)

    def extract_fields(parsed: Column) -> Column:
        is_valid = (parsed[_SENTINEL_FIELD] == _SENTINEL_FIELD) & parsed[
            _CORRUPT_RECORD_FIELD
        ].isNull()
        return F.when(
            is_valid, F.struct(*(untag(parsed[name]).alias(name) for name in names))
        )

    return let(F.from_json(with_sentinel, schema, _STRICT_OPTIONS), extract_fields)
