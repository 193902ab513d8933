"""Resolve address variants to physical sites.

Addresses that are equal after normalization always belong to the same site. Otherwise, two
addresses in a country are in the same building when their house numbers and directionals match,
their street names differ by at most one typo, and they share either the postal code or the street
type, city and state. This lets other fields compensate for a missing or malformed one. A site is a
unit in a building, parsed from either address line. An address without a unit is assigned to the
building's unit if it has exactly one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components
from carecensus.distributed.joins import spread_join
from carecensus.distributed.spelling import DEFAULT_MIN_OVERLAP, build_spelling_edges
from carecensus.functions.addresses import address, is_domestic, normalized_address
from carecensus.functions.text import digest, null_if_empty, normalize_alphanumeric
from carecensus.sources.workspace import materialize, stores_result

_STREET_TYPES = "AVE|BLVD|CIR|CIRCLE|COURT|CT|DR|HIGHWAY|HWY|LANE|LN|PARKWAY|PKWY|PL|PLACE|RD|ST|WAY"
_STREET_TYPE_PATTERN = rf"(?<=\S) +({_STREET_TYPES})\z"

# A single letter or a token with a digit. These distinguish nearby addresses and must match exactly.
_LABEL_PATTERN = r"(?U)\b(?:[^\W\d]*+\d\w*+|\w)\b"
_DIRECTIONAL_PATTERN = r"\b(?=(?:NORTH|SOUTH|EAST|WEST)\b)(\w)\w+"

# Unit types and their spellings. Suites, units, apartments and bare numbers count as one type.
_UNIT_KINDS = {"BLDG": "BLDG|BUILDING", "FL": "FL|FLR|FLOOR", "RM": "RM|ROOM"}
_UNIT_WORDS = "|".join(["STE|UNIT|APT", *_UNIT_KINDS.values()])
_NUMBERED_FLOOR_PATTERN = rf"\b(\d+)(?:ST|ND|RD|TH) (?:{_UNIT_KINDS['FL']})\b"
_INLINE_UNIT_PATTERN = (
    rf"(?s) (?:{_NUMBERED_FLOOR_PATTERN}|(?:{_UNIT_WORDS}) {_LABEL_PATTERN}).*"
)


@stores_result
def resolve_sites(practices: DataFrame) -> DataFrame:
    """Return ``(address, practice_size, site_id)`` for each normalized address.

    An address with no street line or no locality gets its own site.
    """
    parsed = materialize(_parse(practices))
    buildings = connected_components(
        build_spelling_edges(_explode_blocking_keys(parsed))
    )
    building_addresses = materialize(
        parsed.join(buildings, "node", "left").select(
            "address",
            "practice_size",
            F.coalesce("component", "node").alias("building"),
            "unit",
        )
    )
    only_unit = F.when(F.min("unit") == F.max("unit"), F.min("unit"))
    building_summaries = building_addresses.groupBy("building").agg(
        F.min("address").alias("first_address"), only_unit.alias("only_unit")
    )
    site_id = F.hex(digest(F.col("first_address"), F.coalesce("unit", "only_unit")))
    return spread_join(building_addresses, building_summaries, ["building"]).select(
        "address", "practice_size", site_id.alias("site_id")
    )


def assign_sites(practices: DataFrame) -> DataFrame:
    """Add ``site_id`` to a table with one row per distinct address."""
    keyed = practices.withColumn("address", _normalized_address_struct())
    return keyed.join(resolve_sites(practices).drop("practice_size"), "address").select(
        "site_id", *practices.columns
    )


def compute_site_sizes(site_assignments: DataFrame) -> DataFrame:
    """Aggregate to one row per site, keeping the address variant used by the most physicians."""
    most_common_address = F.max(F.struct("practice_size", address()))["address"]
    return (
        site_assignments.groupBy("site_id")
        .agg(
            most_common_address.alias("address"),
            F.sum("practice_size").alias("practice_size"),
            F.count("*").alias("spelling_count"),
        )
        .select("site_id", "address.*", "practice_size", "spelling_count")
    )


def _normalized_address_struct() -> Column:
    return F.struct(
        *(field.alias(name) for name, field in normalized_address().items())
    )


def _normalize_zip_code(code: Column) -> Column:
    """Normalize a ZIP code to five digits, restoring leading zeros dropped by spreadsheets."""
    padded = F.lpad(code, F.when(F.length(code) > 5, 9).otherwise(5), "0")
    is_zip = is_domestic() & code.rlike(r"\A[0-9]{1,9}\z")
    return F.when(is_zip, F.substring(padded, 1, 5)).otherwise(code)


def _parse_unit(text: Column) -> Column:
    """Extract unit labels and their types as a sorted, comma-separated string; null if none."""
    text = F.regexp_replace(text, _NUMBERED_FLOOR_PATTERN, "FL $1")
    for unit_type, pattern in _UNIT_KINDS.items():
        text = F.regexp_replace(text, rf"\b(?:{pattern})\b", unit_type)
    labels = F.regexp_extract_all(
        text, F.lit(rf"(?:\b(?:{'|'.join(_UNIT_KINDS)}) )?{_LABEL_PATTERN}"), 0
    )
    return null_if_empty(F.array_join(F.sort_array(F.array_distinct(labels)), ","))


def _parse(practices: DataFrame) -> DataFrame:
    """Parse each distinct normalized address into comparison fields and assign it a node ID."""
    postal_code = _normalize_zip_code(F.col("code"))
    normalized = (
        practices.withColumn("code", normalize_alphanumeric(F.col("postal_code")))
        .select(
            _normalized_address_struct().alias("address"),
            "practice_size",
            postal_code.alias("area"),
        )
        .groupBy("address")
        .agg(
            F.sum("practice_size").alias("practice_size"),
            F.max_by("area", F.struct("practice_size", "area")).alias("area"),
        )
    )
    line1 = F.col("address.address_line1")
    line2 = F.col("address.address_line2")
    street = F.regexp_replace(line1, _INLINE_UNIT_PATTERN, "")
    unit_text = F.concat_ws(
        " ", F.regexp_extract(line1, _INLINE_UNIT_PATTERN, 0), line2
    )
    city, state = (
        normalize_alphanumeric(F.col(f"address.{name}")) for name in ("city", "state")
    )
    return (
        normalized.withColumn(
            "line", F.regexp_replace(street, _DIRECTIONAL_PATTERN, "$1")
        )
        .withColumn("words", F.trim(F.regexp_replace("line", _LABEL_PATTERN, "")))
        .select(
            "address",
            "practice_size",
            "area",
            F.monotonically_increasing_id().alias("node"),
            F.regexp_extract_all("line", F.lit(_LABEL_PATTERN), 0).alias("house"),
            F.regexp_replace("words", rf"(?U){_STREET_TYPE_PATTERN}|\W", "").alias(
                "street_name"
            ),
            F.regexp_extract("words", _STREET_TYPE_PATTERN, 1).alias("street_type"),
            F.concat(city, F.lit(","), state).alias("town"),
            _parse_unit(unit_text).alias("unit"),
        )
    )


def _explode_blocking_keys(parsed: DataFrame) -> DataFrame:
    """Emit each street name once per blocking key: by postal code, and by street type and town."""
    street_name = F.col("street_name")
    localities = F.array("area", F.concat("street_type", F.lit(","), "town"))
    # A numbered street's parsed name is just its type. Skip fuzzy matching so RD can't match DR.
    is_street_type = street_name.rlike(rf"\A(?:{_STREET_TYPES})\z")
    return (
        parsed.where((street_name != "") | (F.size("house") > 1))
        .withColumn("locality", F.explode(localities))
        .where(F.col("locality").isNotNull())
        .select(
            "node",
            F.xxhash64("house", "locality", "address.country_code").alias("block"),
            street_name.alias("word"),
            F.when(~is_street_type, DEFAULT_MIN_OVERLAP).alias("least_shared"),
        )
    )
