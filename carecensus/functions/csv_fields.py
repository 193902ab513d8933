"""Strict parsing of CSV lines.

Spark's CSV reader tolerates malformed quoting, which silently shifts values into the wrong
columns. Built-in string functions can parse strictly, but must allocate all three hundred fields
of each line. This module finds the field boundaries of a whole Arrow batch at once and copies
only the requested fields.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*\z"


def all_fields(line: Column) -> Column:
    """Apply :func:`fields_at` to every possible field position in the line."""
    return fields_at(line, F.sequence(F.lit(0), F.regexp_count(line, F.lit(","))))


def fields_at(line: Column, positions: Column) -> Column:
    """Return an array of the fields at 0-based ``positions``, or null if quoting is malformed.

    Empty fields and out-of-range positions produce null elements.
    """

    # Nested so that they are pickled by value and executors don't need this package installed.
    def split_fields(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the comma-terminated fields of well-formed lines and each line's start index."""
        terminated = pc.binary_join_element_wise(lines, b"", b",")
        _, offsets, data = terminated.buffers()
        line_offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
        text = np.frombuffer(data, np.uint8, line_offsets[-1])
        in_quotes = np.logical_xor.accumulate(text == ord('"'))
        field_offsets = np.append(
            0, np.flatnonzero((text == ord(",")) & ~in_quotes) + 1
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(field_offsets), data]
        fields = pa.Array.from_buffers(pa.binary(), len(field_offsets) - 1, buffers)
        return fields, np.searchsorted(field_offsets, line_offsets)

    def unquote(fields: pa.Array) -> pa.Array:
        unescaped = pc.replace_substring(pc.binary_slice(fields, 1, -2), '""', '"')
        values = pc.if_else(
            pc.starts_with(fields, '"'), unescaped, pc.binary_slice(fields, 0, -1)
        )
        return pc.if_else(pc.equal(values, b""), None, values).view(pa.string())

    @F.arrow_udf("array<string>")
    def extract_fields(lines: pa.Array, field_positions: pa.Array) -> pa.Array:
        lines = lines.cast(pa.binary())
        well_formed = pc.match_substring_regex(lines, _WELL_FORMED).fill_null(False)
        fields, line_starts = split_fields(pc.if_else(well_formed, lines, b""))
        counts = field_positions.value_lengths().fill_null(0).to_numpy()
        start = np.repeat(line_starts[:-1], counts)
        end = np.repeat(line_starts[1:], counts)
        index = start + field_positions.flatten().to_numpy()
        selected = unquote(
            fields.take(pa.array(index, mask=(index < start) | (index >= end)))
        )
        offsets = pa.array(np.append(0, counts.cumsum()), pa.int32())
        return pa.ListArray.from_arrays(offsets, selected, mask=pc.invert(well_formed))

    return extract_fields(line, positions)
