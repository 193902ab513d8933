"""Look up providers' specialty codes in the taxonomy, a reference table of about a thousand rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join, spread_join
from carecensus.functions.codes import distinct_codes, leading_codes

# Maximum number of codes to inline in an IN list; larger sets use a join.
MAX_LITERAL_CODES = 5_000


def build_classification_lookup(taxonomy: DataFrame) -> DataFrame:
    """Deduplicate to one row per code, with its maximum classification and ``record_count``.

    Tables have no row order, so taking the maximum resolves duplicate codes deterministically.
    """
    return (
        taxonomy.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.max("classification").alias("classification"),
            F.count("*").alias("record_count"),
        )
    )


def with_codes(providers: DataFrame) -> DataFrame:
    """Add ``codes``, the codes before the first null slot. Only these are classified."""
    return providers.withColumn("codes", leading_codes())


def count_code_lists(providers: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``provider_count`` per ``keys`` and ``codes`` list, so each list is looked up once."""
    return (
        with_codes(providers)
        .groupBy(*keys, "codes")
        .agg(F.count("*").alias("provider_count"))
    )


def look_up_codes(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Explode ``codes`` and join to the taxonomy. A row without codes yields one row in ``slot`` 1.

    ``is_holding`` flags the first known code of each ``classification``, which may be null.
    ``unknown_code`` is set on the first occurrence of a code missing from the taxonomy.

    The lookup attaches all codes with the same classification, so duplicates of an earlier slot
    are detected within the row and the registry is never shuffled for deduplication.
    """
    code_lookup = (
        build_classification_lookup(taxonomy)
        .groupBy("classification")
        .agg(F.collect_list("code").alias("family"))
        .withColumn("code", F.explode("family"))
    )
    exploded = df.select("*", F.posexplode_outer("codes").alias("position", "code"))
    code = F.col("code")
    position = F.col("position")
    related_codes = F.col("family")
    earlier_codes = F.slice("codes", 1, position)
    return lookup_join(exploded, code_lookup, ["code"], "left").select(
        *df.columns,
        F.coalesce(position + 1, F.lit(1)).alias("slot"),
        "classification",
        (
            related_codes.isNotNull() & ~F.arrays_overlap(earlier_codes, related_codes)
        ).alias("is_holding"),
        F.when(
            related_codes.isNull() & ~F.array_contains(earlier_codes, code), code
        ).alias("unknown_code"),
    )


def explode_classifications(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Explode ``codes`` into one row per distinct ``classification``, with its first ``slot``."""
    return (
        look_up_codes(df, taxonomy)
        .where("is_holding")
        .drop("is_holding", "unknown_code")
    )


def explode_non_null_classifications(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Apply :func:`explode_classifications` and drop null classifications."""
    return explode_classifications(df, taxonomy).where(
        F.col("classification").isNotNull()
    )


def with_matching_code_count(
    providers: DataFrame, code_lookup: DataFrame, output_column: str
) -> DataFrame:
    """Add the count of each provider's distinct codes, in any slot, found in ``code_lookup``."""
    known_codes = code_lookup.select("code").dropna().distinct()
    keyed = providers.withColumn("code_set", distinct_codes())
    code_rows = known_codes.take(MAX_LITERAL_CODES + 1)
    if len(code_rows) <= MAX_LITERAL_CODES:
        # A SQL string passes the whole set to the JVM in one call; hex literals avoid escaping.
        literals = (
            ", ".join(f"string(X'{code.encode().hex()}')" for (code,) in code_rows)
            or "NULL"
        )
        match_count = F.expr(f"size(filter(code_set, code -> code IN ({literals})))")
    else:
        codes = (
            keyed.select("code_set")
            .distinct()
            .withColumn("code", F.explode("code_set"))
        )
        counts = spread_join(codes, known_codes, ["code"]).groupBy("code_set").count()
        keyed = spread_join(
            keyed, counts.toDF("code_set", output_column), ["code_set"], "left"
        )
        match_count = F.coalesce(output_column, F.lit(0)).cast("int")
    return keyed.select(*providers.columns, match_count.alias(output_column))
