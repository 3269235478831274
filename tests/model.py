"""Unoptimized pure-Python reference implementations used to verify the library's results."""

import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from tallyflow.functions.instants import epoch_ms

_HIGH_PRECISION_CONTEXT = Context(prec=400)


class JsonNumberLiteral(str):
    """The original source text of a JSON number."""


def parse_strict_json_object(text):
    """Parse a strict JSON object into a dict, or return None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_int=JsonNumberLiteral,
            parse_float=JsonNumberLiteral,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def scalar(value):
    if isinstance(value, bool):
        return str(value).lower()
    return str(value) if isinstance(value, str) else None


def parse_amount(text):
    if text is None or not re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ):
        return None
    if Decimal(text).copy_abs() >= 10**22:
        return None
    return Decimal(text).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
    )


def round_to_cents(value):
    if value is None or not math.isfinite(value):
        return None
    return float(
        Decimal(value).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN, _HIGH_PRECISION_CONTEXT
        )
    )


def parse_timestamp_ms(text):
    pattern = r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?Z"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    *fields, fraction = match.groups("")
    try:
        timestamp = datetime(*map(int, fields), tzinfo=timezone.utc)
    except ValueError:
        return None
    return epoch_ms(timestamp) + int(fraction.ljust(3, "0")[:3])


def tokenize(line):
    return [word for word in (line or "").lower().split(" ") if word]


def connected_components(edges):
    """Map each node to a frozenset of the nodes in its connected component."""
    components = {}
    for left, right in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (left, right)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    frozen = {id(component): frozenset(component) for component in components.values()}
    return {node: frozen[id(component)] for node, component in components.items()}


def page_rank(edges, iterations):
    """Return weighted degrees and PageRank scores as two dicts keyed by node."""
    directed_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    degrees = {}
    for node, _ in directed_edges:
        degrees[node] = degrees.get(node, 0) + 1
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        next_scores = dict.fromkeys(degrees, 0.15 / len(degrees))
        for node, neighbor in directed_edges:
            next_scores[neighbor] += 0.85 * scores[node] / degrees[node]
        scores = next_scores
    return degrees, scores
