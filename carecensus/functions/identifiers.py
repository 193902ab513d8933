"""Validation and cleaning of provider identifiers (NPIs) and phone numbers."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecensus.functions.text import null_if_empty


def is_valid_npi(npi: Column) -> Column:
    return npi.rlike(r"\A[0-9]{10}\z")


def clean_npi(npi: Column) -> Column:
    """Strip spreadsheet artifacts (surrounding spaces, a trailing ``.0``) from an NPI.

    Returns null unless exactly ten digits remain.
    """
    return null_if_empty(F.regexp_extract(npi, r"\A *([0-9]{10})(?:\.0)? *\z", 1))


def clean_phone(phone: Column) -> Column:
    """Extract a ten-digit phone number; null for other lengths and placeholders like all zeros."""
    number = F.regexp_replace(phone, "[^0-9]+", "")
    placeholders = [digit * 10 for digit in digits]
    return F.when((F.length(number) == 10) & ~number.isin(placeholders), number)
