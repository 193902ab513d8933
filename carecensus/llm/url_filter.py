"""URL filtering with host and path allow/block lists, without joining pages to the lists.

Each URL is expanded into candidate keys: its host and parent domains combined with its path
prefixes. The keys of all URLs form the universe of a Bloom filter cascade, which then provides
exact list membership tests for those keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.llm.bloom_cascade import BloomCascade
from carecensus.llm.runtime import lower_ascii, store, temp_column_name
from carecensus.sources.workspace import work_scope

# Hostname keywords that indicate gambling, pornography, drug spam or advertising.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

# A URL has one key for each combination of list, host depth and path length among the entries.
MAX_KEYS_PER_URL = 10_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_BLOCKLIST = "blocklist"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def find_abusive_hosts(
    pages: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Build a blocklist of page hosts containing a keyword delimited by dots, dashes or digits."""
    hosts = pages.select(extract_host(F.col("url")).alias("host"))
    return hosts.where(
        F.arrays_overlap(F.split("host", "[-.0-9]+"), F.lit([*keywords]))
    ).distinct()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    **cascade_options,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on ``url``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains by path prefix. The longest
    matching rule wins and is reported as its concatenated host and path. Ties go to the longer
    host, then to ``block`` over ``allow``. If no rule matches, the URL is blocked when its host or
    a parent domain is in the blocklist's ``host`` column, and allowed otherwise.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. A null rule path
    matches every path. Entries with no host or an unknown verdict are ignored.
    """
    spark = pages.sparkSession
    with work_scope():
        entries = store(_rule_entries(rules, blocklist))
        shapes = _entry_shapes(entries)
        parsed = pages.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        candidate_keys = F.transform(
            shapes,
            lambda shape: _key(
                F.call_function(
                    "substring_index", F.col("host"), F.lit("."), -shape.depth
                ),
                F.left("path", shape.length),
                shape.list,
            ),
        )
        cascade = BloomCascade.build(
            entries.select(
                _key(F.col("host"), F.col("path"), F.col("list")).alias("key")
            ),
            parsed.select(F.explode_outer(candidate_keys).alias("key")),
            **cascade_options,
        )

    keys_col = temp_column_name()
    mask_col = temp_column_name()
    matches_col = temp_column_name()
    best_match = F.array_max(F.filter(matches_col, lambda key: key.list != _BLOCKLIST))
    fallback = F.when(F.size(matches_col) > 0, "block").otherwise("allow")
    return (
        parsed.withColumn(keys_col, candidate_keys)
        .withColumn(mask_col, cascade.contains_each(spark, F.col(keys_col)))
        .withColumn(
            matches_col, F.filter(keys_col, lambda _, index: F.col(mask_col)[index])
        )
        .withColumns(
            {"rule": best_match.rule, "verdict": F.coalesce(best_match.list, fallback)}
        )
        .drop(keys_col, mask_col, matches_col)
    )


def _rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Normalize valid rules and blocklist entries into ``(host, path, list)`` rows."""
    entries = rules.where(F.col("verdict").isin("allow", "block")).select(
        "host", "path", "verdict"
    )
    if blocklist is not None:
        entries = entries.union(blocklist.select("host", F.lit(""), F.lit(_BLOCKLIST)))
    return entries.where(F.col("host") != "").select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("verdict").alias("list"),
    )


def _entry_shapes(entries: DataFrame) -> Column:
    """Return the entries' distinct ``(list, depth, length)`` combinations as an array literal."""
    depth = F.size(F.split("host", "[.]"))
    shapes = (
        entries.select("list", depth, F.length("path"))
        .distinct()
        .take(MAX_KEYS_PER_URL + 1)
    )
    if len(shapes) > MAX_KEYS_PER_URL:
        raise ValueError(
            f"These lists would give a URL more than {MAX_KEYS_PER_URL} keys."
        )
    literals = ", ".join(
        f"struct('{name}', {depth}, {length})" for name, depth, length in shapes
    )
    return F.expr(f"array({literals})").cast(
        "array<struct<list: string, depth: int, length: int>>"
    )


def _key(host: Column, path: Column, list_name: Column) -> Column:
    """Build a lookup key as a struct that sorts by rule precedence."""
    rule = F.concat(host, path)
    return F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        list_name.alias("list"),
        rule.alias("rule"),
    )
