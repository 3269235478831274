"""Binary serialization of keys and counts: UTF-8 text and eight-byte big-endian integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_text(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes to text; null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def encode_long(value: Column) -> Column:
    """Encode an integer as eight bytes of big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def decode_long(data: Column) -> Column:
    """Decode the output of `encode_long`; null unless there are exactly eight bytes."""
    return F.when(F.length(data) == 8, F.conv(F.hex(data), 16, -10).cast("long"))
