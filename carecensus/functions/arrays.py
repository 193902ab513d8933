"""General-purpose array helpers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_non_null(values: Column) -> Column:
    """Return the distinct non-null elements of an array, in order of first appearance."""
    return F.array_except(values, F.array(F.lit(None)))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from one JSON literal, avoiding a Spark call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that use it.
    It can't inline the output of an explode, so this explodes a single-element array.
    """
    return F.explode(F.array(expr))
