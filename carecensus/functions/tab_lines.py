"""Encoding of string columns as one tab-separated line to reduce shuffle and sort size.

In a row or array, Spark uses eight bytes per value, null or not, and pads each string. A line
adds only one tab per value. The encoding is lossless: comparing lines or their fields is
equivalent to null-safe equality on the original values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = {"%": "%25", "\t": "%09"}

# Null sentinel. It can't collide with a real value because percent signs are escaped.
NULL_FIELD = "%"

# Splitting a string replaces any malformed UTF-8. Decoding with this charset preserves every byte.
_BYTE_CHARSET = "ISO-8859-1"


def encode_line(columns: Sequence[str]) -> Column:
    """Encode the columns as a tab-separated line with one field per column. Never null."""
    return F.concat_ws("\t", *(_encode_field(F.col(column)) for column in columns))


def decode_line(line: Column, columns: Sequence[str]) -> list[Column]:
    """Decode a line produced by :func:`encode_line` back into its columns."""
    fields = split_line(line)
    return [
        decode_field(fields[position]).alias(name)
        for position, name in enumerate(columns)
    ]


def split_line(line: Column) -> Column:
    """Split a line into encoded fields, to compare directly or pass to :func:`decode_field`."""
    return F.split(F.decode(line.cast("binary"), _BYTE_CHARSET), "\t")


def decode_field(field: Column) -> Column:
    """Decode a field from :func:`split_line` to its original value."""
    value = F.encode(field, _BYTE_CHARSET).cast("string")
    for raw, escaped in reversed(_ESCAPES.items()):
        value = F.replace(value, F.lit(escaped), F.lit(raw))
    return F.when(field != NULL_FIELD, value)


def _encode_field(value: Column) -> Column:
    field = value
    for raw, escaped in _ESCAPES.items():
        field = F.replace(field, F.lit(raw), F.lit(escaped))
    return F.coalesce(field, F.lit(NULL_FIELD))
