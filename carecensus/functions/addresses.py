"""Column expressions for the six address fields and for practice sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecensus.functions.text import ascii_upper, null_if_empty
from carecensus.schema import ADDRESS_COLUMNS

HOME_COUNTRY = "US"

# Minimum number of physicians for each practice size band.
SIZE_BANDS = {"sole": 1, "small": 2, "medium": 6, "large": 11}

# Address words and their postal abbreviations.
ABBREVIATIONS = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "BOULEVARD": "BLVD",
    "SUITE": "STE",
}


def address() -> Column:
    """Combine the six address fields into a struct key named ``address``.

    Struct fields use null-safe equality, so grouping and joining match how practices are defined.
    """
    return F.struct(*ADDRESS_COLUMNS).alias("address")


def is_domestic() -> Column:
    return F.col("country_code").isNull() | (F.col("country_code") == HOME_COUNTRY)


def size_band(size: Column) -> Column:
    """Return the band name for a practice size, or null for an empty practice."""
    largest_first = reversed(SIZE_BANDS.items())
    return F.coalesce(
        *(F.when(size >= min_size, band) for band, min_size in largest_first)
    )


def normalize_field(text: Column) -> Column:
    """Normalize case, punctuation, spacing and abbreviations. Empty results become null."""
    abbreviations = F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )

    def abbreviate(word: Column) -> Column:
        return F.coalesce(F.try_element_at(abbreviations, word), word)

    words = F.array_remove(
        F.split(ascii_upper(F.regexp_replace(text, "[.,#]", "")), " "), ""
    )
    return null_if_empty(F.array_join(F.transform(words, abbreviate), " "))


def normalized_address() -> dict[str, Column]:
    """Normalize the address fields, with a five-digit postal code and null for the home country."""
    fields = {column: normalize_field(F.col(column)) for column in ADDRESS_COLUMNS}
    fields["postal_code"] = F.substring(fields["postal_code"], 1, 5)
    fields["country_code"] = F.nullif(fields["country_code"], F.lit(HOME_COUNTRY))
    return fields
