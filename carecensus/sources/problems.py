"""Data quality reporting for invalid input values that a job skipped."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.sources.output import Version

logger = logging.getLogger(__name__)

UNKNOWN_CODES = "unknown_codes"
MALFORMED_DATES = "malformed_dates"

_MAX_EXAMPLES = 3


class DataQualityError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be skipped."""


def raise_on_problems(name: str, problems: DataFrame) -> None:
    """Raise :class:`DataQualityError` if there are any invalid values."""
    if summary := _summarize(name, problems):
        raise DataQualityError(summary)


def report_problems(
    version: Version, name: str, problems: DataFrame, strict: bool
) -> None:
    """Write invalid values with their ``provider_count``. If any exist, warn, or raise if ``strict``."""
    if summary := _summarize(name, version.write(name, problems)):
        message = f"{summary} All are listed in {version.table_path(name)}."
        if strict:
            raise DataQualityError(message)
        logger.warning(message)


def _summarize(name: str, problems: DataFrame) -> str | None:
    top_rows = problems.orderBy(F.desc("provider_count")).take(_MAX_EXAMPLES)
    examples = ", ".join(str(row.asDict()) for row in top_rows)
    return f"Found {name.replace('_', ' ')}, such as {examples}." if top_rows else None
