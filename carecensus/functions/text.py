"""Text normalization and join keys for fuzzy matching."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps Latin, Greek and Cyrillic letters to their unaccented uppercase forms.
_ACCENT_FOLD_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0].upper()[0]
    for letter in filter(str.isalpha, map(chr, range(0x500)))
}


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_letters(text: Column) -> Column:
    """Keep only ASCII letters and uppercase them."""
    return ascii_upper(F.regexp_replace(text, "[^A-Za-z]+", ""))


def normalize_alphanumeric(text: Column) -> Column:
    """Keep only letters and digits, uppercase them and strip accents. Empty results become null."""
    alphanumeric = F.regexp_replace(text, r"[^\p{L}0-9]+", "")
    folded = F.translate(
        alphanumeric, "".join(_ACCENT_FOLD_MAP), "".join(_ACCENT_FOLD_MAP.values())
    )
    return null_if_empty(folded)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams, or an empty array for strings under three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def digest(*fields: Column) -> Column:
    """Compute an order-sensitive 128-bit hash of the fields. Null and empty strings differ."""
    aliased = (field.alias(str(position)) for position, field in enumerate(fields))
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*aliased)), 256), 1, 32))
