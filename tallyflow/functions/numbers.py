"""Parse, round and format numeric amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.binding import let

JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Amounts are summed as decimals, so that totals do not depend on order or partitioning.
MONEY_LIMIT = 1e22
MONEY = "DECIMAL(29,6)"
MONEY_TOTAL = "DECIMAL(38,6)"

_NUMBER = rf"\A{JSON_NUMBER}\z"
_INTEGER = r"\A-?(?:0|[1-9]\d*+)\z"
_PLAIN_MONEY = r"\A-?(?:0|[1-9]\d{0,21})(?:\.\d++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above all other doubles."""
    return F.abs(value) <= sys.float_info.max


def parse_long(text: Column) -> Column:
    """Parse a JSON integer as a long; null if it is invalid or does not fit in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a JSON number as the nearest double; null if it is invalid or out of range."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & is_finite(value), value)


def parse_money(text: Column) -> Column:
    """Parse a JSON number of magnitude below `MONEY_LIMIT` to six decimal places; otherwise null.

    Rounds half away from zero on the original digits, without converting through a double.
    """
    decimal_value = text.try_cast(MONEY)
    magnitude = F.abs(parse_double(text))
    # A number just under the limit rounds up to the limit when parsed as a double.
    rounds_up_to_limit = (magnitude == MONEY_LIMIT) & text.rlike(r"\A-?[0.]*9")
    return (
        F.when(text.rlike(_PLAIN_MONEY), decimal_value)
        # Rescaling something like 1e-999999999 digit by digit would stall the task.
        .when(magnitude < 1e-9, F.lit(0).cast(MONEY)).when(
            (magnitude < MONEY_LIMIT) | rounds_up_to_limit, decimal_value
        )
    )


def round_to_cents(value: Column) -> Column:
    """Round a double's exact binary value half-even to two decimal places; null if not finite.

    `round` and `bround` use the decimal string representation instead, so they round 2.675, which
    is stored as 2.67499..., to 2.68.
    """
    formatted = F.call_function("format_number", value, F.lit("0.00"))
    return F.when(is_finite(value), formatted.try_cast("double"))


def format_money(total: Column) -> Column:
    """Format a decimal with all its significant digits and at least one decimal place."""
    digits = F.rtrim(total.cast(MONEY_TOTAL).cast("string"), F.lit("0"))
    return F.regexp_replace(digits, r"\.\z", ".0")


def format_double(value: Column) -> Column:
    """Format a finite double as its shortest round-trip string: `4.0`, `-0.0`, `1.25E7`."""
    magnitude = F.abs(value)
    shortest = let(
        _integer_digits(magnitude),
        lambda digits: _shortest_round_trip(magnitude, digits),
    )
    signed = F.concat(F.when(value < 0, "-").otherwise(""), shortest)
    # On Java 17, a cast can produce more digits than needed for magnitudes of 2^53 and above.
    return F.when(magnitude >= 2.0**53, signed).otherwise(value.cast("string"))


def _integer_digits(magnitude: Column) -> Column:
    """Return a large double's digits: exact where decimal arithmetic allows, else zero-padded."""
    high, low = (
        part.try_cast("long").cast("DECIMAL(19)")
        for part in (magnitude / 2**62, magnitude % 2**62)
    )
    return F.coalesce(
        (high * 2**62 + low).cast("string"), F.format_string("%.0f", magnitude)
    )


def _shortest_round_trip(magnitude: Column, digits: Column) -> Column:
    """Find the lowest-precision string that round-trips, trying the nearer rounding first."""

    def build_candidates(precision: Column) -> Column:
        def format_scientific(prefix: Column) -> Column:
            mantissa = F.regexp_replace(
                (prefix * 10).cast("string"), r"^(.)(.+?)0*$", "$1.$2"
            )
            exponent = (
                F.length(digits) - precision + F.length(prefix.cast("string")) - 1
            )
            return F.concat(mantissa, F.lit("E"), exponent.cast("string"))

        truncated = F.left(digits, precision).cast("long")
        carry = (F.substr(digits, precision + 1) >= "5").cast("long")
        return F.transform(
            F.array(truncated + carry, truncated + 1 - carry), format_scientific
        )

    candidates = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(17)), build_candidates)
    )
    return F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == magnitude), 0
    )
