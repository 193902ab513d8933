"""Typo-tolerant record linkage without pairwise comparison.

Each word is expanded into patterns shared with exactly the words one edit away: a substitution,
insertion, deletion or adjacent transposition. The patterns are join keys. Records sharing a key
link to the one with the lowest ID, so cost scales with the number of records rather than pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecensus.distributed.joins import spread_join
from carecensus.sources.workspace import materialize

# Minimum fraction of letters two spellings must share to match without other evidence.
DEFAULT_MIN_OVERLAP = 0.75


def spelling_patterns(word: Column, min_overlap: Column) -> Column:
    """Return an array of the word and its single-edit patterns.

    Two words share a pattern only if the fraction of the longer word's letters found in the other
    is at least ``min_overlap``. A transposition counts as full overlap. A null ``min_overlap``
    requires an exact match.
    """
    length = F.length(word)

    def expand(last_pos: Column, overlap: Column, pattern_fn) -> Column:
        patterns = F.transform(F.sequence(F.lit(1), last_pos), pattern_fn)
        return F.when((last_pos > 0) & (overlap >= min_overlap), patterns).otherwise(
            F.array()
        )

    def transposition_pattern(pos: Column) -> Column:
        pair = F.substring(word, pos, 2)
        return F.overlay(
            word, F.concat(F.lit("~"), F.least(pair, F.reverse(pair))), pos, 2
        )

    wildcard = F.lit("*")
    return F.concat(
        F.array(word),
        expand(length - 1, F.lit(1), transposition_pattern),
        expand(
            length,
            F.try_divide(length - 1, length),
            lambda pos: F.overlay(word, wildcard, pos),
        ),
        expand(
            length + 1,
            length / (length + 1),
            lambda pos: F.overlay(word, wildcard, pos, 0),
        ),
    )


def build_spelling_edges(mentions: DataFrame) -> DataFrame:
    """Build ``(src, dst)`` edges connecting matching ``(node, block, word, least_shared)`` rows.

    Rows match if they are in the same block and share one of their :func:`spelling_patterns`.
    """
    word_hash = F.xxhash64("word")
    candidate_blocks = (
        mentions.groupBy("block")
        .agg(
            F.count("*").alias("mentions"),
            (F.min(word_hash) != F.max(word_hash)).alias("varied"),
        )
        .where(F.col("mentions") > 1)
    )
    patterns = spelling_patterns(
        F.col("word"), F.when(F.col("varied"), F.col("least_shared"))
    )
    node_patterns = materialize(
        spread_join(mentions, candidate_blocks, ["block"])
        .withColumn("pattern", F.explode(patterns))
        .select("node", "block", F.xxhash64("pattern").alias("pattern"))
    )
    representatives = (
        node_patterns.groupBy("block", "pattern")
        .agg(F.min("node").alias("dst"), F.max("node").alias("last"))
        .where(F.col("dst") != F.col("last"))
    )
    return (
        spread_join(node_patterns, representatives, ["block", "pattern"])
        .select(F.col("node").alias("src"), "dst")
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def find_similar_words(mentions: DataFrame) -> DataFrame:
    """Pair each distinct ``(block, word)`` with every ``other`` word in its block one edit away.

    ``shared`` is the overlap ratio used by :func:`spelling_patterns`, and ``changed_letter`` flags
    substitutions. Candidates are found by symmetric deletion: they are equal after deleting a
    letter from one or both. Variants are generated after the shuffle, so each word is shuffled
    only once.
    """
    word, delete_pos = F.col("word"), F.col("gap")
    variant = F.when(delete_pos == 0, word).otherwise(
        F.overlay(word, F.lit(""), delete_pos, 1)
    )
    pairs = (
        mentions.repartition("block")
        .withColumn("mentions", F.count("*").over(Window.partitionBy("block")))
        .where("mentions > 1")
        .select("block", "word")
        .distinct()
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(word))))
        .groupBy(F.xxhash64("block", variant), "block")
        .agg(F.collect_list(F.struct(word, delete_pos)).alias("alike"))
        .where(F.size("alike") > 1)
        .withColumn("a", F.explode("alike"))
        .select("block", "a", F.explode("alike").alias("b"))
    )
    substituted = F.expr("a.gap = b.gap")
    inserted = F.expr("a.gap = 0 OR b.gap = 0")
    transposed = F.expr(
        "abs(a.gap - b.gap) = 1 AND substr(a.word, a.gap, 1) = substr(b.word, b.gap, 1)"
    )
    max_len = F.greatest(F.length("a.word"), F.length("b.word"))
    return (
        pairs.where(
            (F.col("a.word") != F.col("b.word")) & (substituted | inserted | transposed)
        )
        .select(
            "block",
            "a.word",
            F.col("b.word").alias("other"),
            F.when(substituted | inserted, F.try_divide(max_len - 1, max_len))
            .otherwise(1)
            .alias("shared"),
            substituted.alias("changed_letter"),
        )
        .distinct()
    )
