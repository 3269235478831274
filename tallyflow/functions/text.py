"""Split lines into words and fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Lowercase a line and split it on single spaces, dropping trailing empty words.

    Leading spaces, repeated spaces and empty lines produce empty words. A line that is null or
    contains only spaces returns null. Other whitespace is not treated as a delimiter.
    """
    trimmed = F.rtrim(line)
    return F.when((trimmed != "") | (line == ""), F.split(F.lower(trimmed), " "))


def nonempty_words(line: Column) -> Column:
    """Lowercase a line and split it on spaces, dropping all empty words."""
    return F.array_remove(F.split(F.lower(line), " "), "")


def adjacent_pairs(items: Column) -> Column:
    """Pair each array element with the next one, returning an array of two-field structs."""
    num_pairs = F.greatest(F.array_size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs))


def split_fields(line: Column, delimiter: str) -> Column:
    """Lowercase a line and split it on a literal delimiter, without trimming the fields."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return F.split(F.lower(line), re.escape(delimiter.lower()))
