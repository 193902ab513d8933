"""Column expressions for a provider's fifteen specialty code slots."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecensus.defaults import PHYSICIAN_PREFIX, PSYCHOLOGIST_PREFIX
from carecensus.functions.arrays import distinct_non_null
from carecensus.schema import CODE_COLUMNS


def has_code_prefix(prefix: str) -> Column:
    """Return whether any slot starts with ``prefix`` (case-sensitive, without trimming).

    Uses a plain OR chain to allow predicate pushdown to the file scan. The result is null rather
    than false when nothing matches and a slot is null; see :func:`as_flag`.
    """
    return reduce(or_, (F.col(slot).startswith(prefix) for slot in CODE_COLUMNS))


def is_physician() -> Column:
    return has_code_prefix(PHYSICIAN_PREFIX)


def is_psychologist() -> Column:
    return has_code_prefix(PSYCHOLOGIST_PREFIX)


def as_flag(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def leading_slot_count() -> Column:
    """Count the slots before the first null slot."""
    count = F.when(F.col(CODE_COLUMNS[0]).isNull(), 0)
    for num_filled, slot in enumerate(CODE_COLUMNS[1:], start=1):
        count = count.when(F.col(slot).isNull(), num_filled)
    return count.otherwise(len(CODE_COLUMNS))


def leading_codes() -> Column:
    """Return the codes before the first null slot, in slot order."""
    return F.slice(F.array(*CODE_COLUMNS), 1, leading_slot_count())


def distinct_codes() -> Column:
    """Return the provider's distinct non-null codes across all slots."""
    return distinct_non_null(F.array(*CODE_COLUMNS))


def has_slot_gap() -> Column:
    """Return whether a non-null slot follows a null slot."""
    adjacent_slots = zip(CODE_COLUMNS, CODE_COLUMNS[1:])
    return reduce(
        or_, (F.col(a).isNull() & F.col(b).isNotNull() for a, b in adjacent_slots)
    )
