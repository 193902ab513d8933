"""License notice detection using an exact set-similarity join (Xiao et al., 2008).

Texts are split into overlapping blocks of words, and a block matches a template if it contains
enough of the template's distinct words. With words sorted by ascending corpus frequency, two sets
with sufficient overlap must share a word in their short prefixes. Blocks are joined to templates
only on those words, and length and positional filters prune most pairs before their overlap is
computed. There are no false negatives. Every step is a built-in DataFrame operation.

The texts are read once and dictionary-encoded: each word becomes its 1-based index in the template
vocabulary, or 0 if it is out of vocabulary and so can't contribute to an overlap.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.functions.arrays import literal_array
from carecensus.llm.license_templates import PHRASES, TEMPLATES, Template
from carecensus.llm.runtime import lower_ascii, store

# Word delimiters: everything except digits, lowercase letters and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

THRESHOLD = 0.85

# Capped because template words become literals in the query plan and their prefixes are broadcast.
MAX_TEMPLATE_WORDS = 100_000


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Detect the licenses mentioned in each row's text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (the number of phrase matches), ``first_word`` and
    ``last_word`` (0-based start positions of the first and last phrase match; null if none),
    ``base_labels`` (phrase labels), ``labels`` (phrase and template labels) and ``score`` (the best
    match's containment, or 0). Both label columns are sorted and comma-separated.

    When templates of one family match overlapping spans of a block, the one with the closest word
    order is selected. Ties are broken by highest containment, then longest template, then label.
    Non-overlapping notices keep their own labels.

    Only A-Z are lowercased. A null text has no words. Each row is scanned independently, even if
    its id is null or duplicated.
    """
    join = _TemplateJoin(templates, threshold)
    hits = (
        _phrase_positions(_split_words(phrase), label)
        for phrase, label in phrases.items()
    )
    empty_hits = F.array().cast("array<struct<start: long, label: string>>")
    encoded = join.encode(docs, F.concat(empty_hits, *hits).alias("places"))

    match = F.struct("label", "containment", "overlap", join.stands().alias("stands"))
    matched = (
        join.matches(encoded)
        .groupBy("row", "block_start", "family")
        .agg(F.collect_list(match).alias("rivals"))
        .select("row", F.inline(_best_matches(F.col("rivals"))))
        .groupBy("row")
        .agg(
            F.collect_set("label").alias("matched"), F.max("containment").alias("score")
        )
    )
    base_labels = F.col("places.label")
    return encoded.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _join_labels(base_labels).alias("base_labels"),
        _join_labels(F.coalesce(F.concat(base_labels, "matched"), base_labels)).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find every block-template pair whose ``containment`` is at least the threshold.

    Returns ``(doc_id, block_start, label, family, overlap, containment)``. Blocks are twice as
    long as the longest template, with a stride of half a block, so any notice fits entirely
    within one block regardless of line breaks.
    """
    join = _TemplateJoin(templates, threshold)
    return join.matches(join.encode(docs)).drop("row", "codes", "wording")


class _TemplateJoin:
    def __init__(self, templates: Sequence[Template], threshold: float):
        notices = [_split_words(template.text) for template in templates]
        if (
            not notices
            or not all(notices)
            or sum(map(len, notices)) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need words, and at most {MAX_TEMPLATE_WORDS} in all."
            )
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._templates = templates
        self._threshold = threshold
        self._stride = max(map(len, notices))
        # Short words tend to be frequent, so putting them first speeds up the linear search.
        self._vocabulary = sorted(
            set().union(*notices), key=lambda word: (len(word), word)
        )
        word_to_code = {
            word: code for code, word in enumerate(self._vocabulary, start=1)
        }
        self._wordings = [[word_to_code[word] for word in notice] for notice in notices]
        self._code_sets = list(map(set, self._wordings))

    def encode(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Materialize ``(row, doc_id, n_words, codes)`` plus columns derived from ``words``."""

        def encode_word(word: Column) -> Column:
            position = F.array_position(literal_array(self._vocabulary, "string"), word)
            return F.when(word.isin(self._vocabulary), position.cast("int")).otherwise(
                0
            )

        words = F.array_remove(
            F.split(lower_ascii(F.coalesce("text", F.lit(""))), SEPARATORS), ""
        )
        return store(
            docs.select("doc_id", words.alias("words")).select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                F.transform("words", encode_word).alias("codes"),
                *extra_cols,
            )
        )

    def matches(self, encoded: DataFrame) -> DataFrame:
        ranks = self._ranks(encoded)
        prefixes = self._template_prefixes(encoded.sparkSession, ranks)
        length_filter = F.size("ranks") >= F.col("needed")
        position_filter = F.size("ranks") - F.col("position") >= F.col("needed")
        common = F.array_intersect("ranks", "template_ranks")
        return (
            self._block_prefixes(encoded, ranks)
            .join(F.broadcast(prefixes), "rank")
            .where(length_filter & position_filter)
            # A pair can join on several words; deduplicate by keeping the rarest shared word.
            .where(
                (F.size(common) >= F.col("needed"))
                & (F.array_min(common) == F.col("rank"))
            )
            .select(
                *(
                    "row",
                    "doc_id",
                    "block_start",
                    "label",
                    "family",
                    "codes",
                    "wording",
                ),
                F.size(common).alias("overlap"),
                (F.size(common) / F.size("template_ranks")).alias("containment"),
            )
        )

    def stands(self) -> Column:
        """Return the ``(fit, first, last)`` spans of the block that best match the template.

        Each template-length window is scored by the fraction of the template's bigrams it
        contains. Its span runs from the first word of the matching bigrams to the last.
        """
        base = F.lit(len(self._vocabulary) + 1).cast("long")
        length = F.size("wording") - 1

        def bigrams(col_name: str) -> Column:
            return F.transform(
                col_name, lambda code, i: code * base + F.get(col_name, i + 1)
            )

        n_distinct_bigrams = F.size(
            F.array_distinct(F.array_compact(bigrams("wording")))
        )

        def to_spans(hits: Column) -> Column:
            def score_window(window: Column) -> Column:
                return F.struct(
                    (
                        F.size(F.array_distinct(window["pair"])) / n_distinct_bigrams
                    ).alias("fit"),
                    F.array_min(window["at"]).alias("first"),
                    (F.array_max(window["at"]) + 1).alias("last"),
                )

            def get_window(first: Column) -> Column:
                return F.filter(
                    hits, lambda hit: (hit.at - first.at).between(0, length - 1)
                )

            return F.transform(F.transform(hits, get_window), score_window)

        def find_hits(template_bigrams: Column) -> Column:
            block_bigrams = F.transform(
                bigrams("codes"),
                lambda bigram, i: F.struct(bigram.alias("pair"), i.alias("at")),
            )
            return F.filter(
                block_bigrams, lambda x: F.array_contains(template_bigrams, x.pair)
            )

        def keep_best(spans: Column) -> Column:
            best_spans = F.filter(
                spans, lambda span: span.fit == F.array_max(spans["fit"])
            )
            block = (
                F.lit(0.0).alias("fit"),
                F.lit(0).alias("first"),
                F.size("codes").alias("last"),
            )
            return F.when(F.size(spans) > 0, best_spans).otherwise(
                F.array(F.struct(*block))
            )

        # Bind each step's input to a lambda variable so that it is evaluated only once.
        return reduce(
            F.transform, (find_hits, to_spans, keep_best), F.array(bigrams("wording"))
        )[0]

    def _needed(self, size: int) -> int:
        """Return the minimum overlap required for a template with ``size`` distinct words."""
        return next(
            overlap for overlap in range(size + 1) if overlap / size >= self._threshold
        )

    def _ranks(self, encoded: DataFrame) -> list[int]:
        """Return each word's rank by ascending corpus frequency, indexed by word code."""
        codes = encoded.select(F.explode("codes").alias("code")).where("code > 0")
        counts = dict(codes.groupBy("code").count().collect())
        all_codes = range(len(self._vocabulary) + 1)
        rarest_first = sorted(all_codes, key=lambda code: counts.get(code, 0))
        return sorted(all_codes, key=rarest_first.__getitem__)

    def _block_prefixes(self, encoded: DataFrame, ranks: list[int]) -> DataFrame:
        """Return each block's sorted ``ranks``, with a row per prefix ``position`` and ``rank``."""
        stride = self._stride
        rank_by_code = literal_array(ranks, "int")

        def build_block(start: Column) -> Column:
            words = F.slice("codes", start + 1, 2 * stride)
            codes = F.array_distinct(F.array_remove(words, 0))
            sorted_ranks = F.sort_array(
                F.transform(codes, lambda code: rank_by_code[code])
            )
            return F.struct(
                start.alias("block_start"),
                sorted_ranks.alias("ranks"),
                words.alias("codes"),
            )

        last_start = F.greatest(F.size("codes") - stride - 1, F.lit(0))
        # Build blocks before exploding, or each exploded row would carry a copy of the whole text.
        blocks = F.transform(
            F.sequence(F.lit(0), last_start, F.lit(stride)), build_block
        )
        min_overlap = min(self._needed(len(codes)) for codes in self._code_sets)
        prefix = F.slice(
            "ranks", 1, F.greatest(F.size("ranks") - min_overlap + 1, F.lit(0))
        )
        return encoded.select("row", "doc_id", F.inline_outer(blocks)).select(
            "*", F.posexplode_outer(prefix).alias("position", "rank")
        )

    def _template_prefixes(self, spark: SparkSession, ranks: list[int]) -> DataFrame:
        """Return one row per word of each template's prefix.

        The prefix length is one more than the number of words a match is allowed to miss.
        """
        rows = []
        for (label, family, _), codes in zip(self._templates, self._wordings):
            word_ranks = sorted(ranks[code] for code in set(codes))
            needed = self._needed(len(word_ranks))
            row = {
                "label": label,
                "family": family,
                "template_ranks": word_ranks,
                "needed": needed,
            }
            row["wording"] = codes
            rows += [
                {"rank": rank, **row}
                for rank in word_ranks[: len(word_ranks) - needed + 1]
            ]
        fields = (
            "rank: int, label: string, family: string, template_ranks: array<int>, needed: int, "
            "wording: array<int>"
        )
        rows_literal = literal_array(rows, f"struct<{fields}>")
        return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def _best_matches(matches: Column) -> Column:
    """Filter a family's matches in a block to those with a span that no better match overlaps."""

    def sort_key(match: Column, span: Column) -> Column:
        keys = -span.fit, -match.containment, -match.overlap, match.label
        return F.struct(*(value.alias(f"by_{n}") for n, value in enumerate(keys)))

    def is_outranked(match: Column, span: Column) -> Column:
        def outranks(other: Column, other_span: Column) -> Column:
            overlaps = (other_span["first"] <= span["last"]) & (
                span["first"] <= other_span["last"]
            )
            return overlaps & (sort_key(other, other_span) < sort_key(match, span))

        return F.exists(
            matches, lambda other: F.exists(other.stands, lambda s: outranks(other, s))
        )

    return F.filter(
        matches, lambda m: F.exists(m.stands, lambda s: ~is_outranked(m, s))
    )


def _split_words(text: str) -> list[str]:
    return list(filter(None, re.split(SEPARATORS, text.encode().lower().decode())))


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Return ``(start, label)`` for each occurrence of the phrase in ``words``."""

    def match_at(word: Column, start: Column) -> Column:
        is_full_match = F.slice("words", start + 1, len(phrase)) == F.lit(phrase)
        hit = F.struct(start.cast("long").alias("start"), F.lit(label).alias("label"))
        return F.when((word == phrase[0]) & is_full_match, hit)

    hits = F.array_compact(F.transform("words", match_at))
    return F.when(F.array_contains("words", phrase[0]), hits).otherwise(F.array())


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
