"""Quality rules calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

Each rule has a grid of cutoffs from loose to strict. Within each stratum, such as a language, the
rules in a set are tightened together as long as an exact binomial test on labelled documents shows
that the false rejection rate stays within the limit. This fixed-sequence testing needs no
multiple-testing correction; the risk is split across strata and rule sets (Bonferroni). The rule
sets are the full set and each leave-one-out subset, as a rule may not suit a stratum at any cutoff.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carecensus.llm import binomial
from carecensus.llm.runtime import (
    Batches,
    join_lookup,
    map_batches,
    store,
    temp_column_name,
)
from carecensus.llm.text_counts import COUNTS, text_counts
from carecensus.sources.workspace import stores_result

STEPS = 20

# Base rule for every stratum: a minimum word count and a cap on words in repeated phrases.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a text if the ratio ``count / per`` is beyond a cutoff, towards ``loosest``."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    @property
    def ladder(self) -> list[float]:
        return np.geomspace(self.loosest, self.strictest, STEPS).round(4).tolist()

    def rejects(self, counts: Column, cutoff: Column) -> Column:
        ratio = F.try_divide(counts[self.count], counts[self.per])
        return ratio > cutoff if self.loosest > self.strictest else ratio < cutoff

    def steps_passed(self, counts: Column) -> Column:
        return STEPS - F.size(
            F.filter(F.lit(self.ladder), partial(self.rejects, counts))
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.5, 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("letterless_words", "n_letterless", "n_words", 0.9, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
    Rule("short_words", "word_chars", "n_words", 1.5, 3.0),
)

_CUTOFFS_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "cutoffs": pa.map_(pa.string(), pa.float64()),
        "n_good": pa.int64(),
        "n_good_rejected": pa.int64(),
        "rejection_bound": pa.float64(),
    }
)


@stores_result
def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate per-stratum cutoffs on a holdout of ``(doc_id, label)`` rows, where 1 means good.

    With probability ``1 - risk``, no stratum rejects more than ``max_false_rejection`` of the good
    texts that pass the base rule. Among the settings that pass the test, the one with the fewest
    errors is selected, taking the middle one on ties. Returns ``stratum``, ``cutoffs`` by rule, the
    holdout's ``n_good`` and ``n_good_rejected``, and the resulting exact upper ``rejection_bound``.

    Strata with too few good examples are omitted, and null is its own stratum. Duplicate texts
    count once, since they add no independent evidence. Null ids and labels other than 0 and 1 are
    ignored, and a text with both labels counts as good.
    """
    doc_labels = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("label") == 1).alias("good"))
    texts = docs.select(
        "doc_id", "text", F.col(stratum).cast("string").alias("stratum")
    )
    labelled_counts = join_lookup(texts, doc_labels, ["doc_id"], "inner").select(
        "stratum",
        "good",
        F.xxhash64("text").alias("text_hash"),
        text_counts(docs.sparkSession, F.col("text")).alias("counts"),
    )
    holdout = (
        store(labelled_counts)
        .where(~_base_failed(F.col("counts")))
        .groupBy("stratum", "text_hash", "counts")
        .agg(F.max("good").alias("good"))
    )

    rule_sets = [
        rules,
        *(
            [r for r in rules if r is not excluded]
            for excluded in rules
            if len(rules) > 1
        ),
    ]
    steps_per_rule = F.struct(
        *(rule.steps_passed(F.col("counts")).alias(rule.name) for rule in rules)
    )
    steps_per_set = (
        F.array_min(F.array(*(F.col("passed")[r.name] for r in subset)))
        for subset in rule_sets
    )
    histograms = store(
        holdout.withColumn("passed", steps_per_rule)
        .select(
            "stratum",
            "good",
            F.posexplode(F.array(*steps_per_set)).alias("rule_set", "steps"),
        )
        .groupBy("stratum", "rule_set", "good", "steps")
        .count()
        .groupBy("stratum")
        .agg(
            F.collect_list(F.struct("rule_set", "good", "steps", "count")).alias(
                "tallies"
            )
        )
    )
    risk_per_test = risk / max(histograms.count() * len(rule_sets), 1)

    def calibrate_batches(batches: Batches) -> Batches:
        for batch in batches:
            strata = batch.to_pylist()
            cutoff_rows = (
                _select_cutoffs(row, rule_sets, max_false_rejection, risk_per_test)
                for row in strata
            )
            yield pa.RecordBatch.from_pylist(
                list(filter(None, cutoff_rows)), _CUTOFFS_SCHEMA
            )

    return map_batches(
        histograms, calibrate_batches, from_arrow_schema(_CUTOFFS_SCHEMA)
    )


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add each text's counts, ``base_failed``, ``kept`` and the names of its ``failed_rules``.

    A text exactly at a cutoff passes. Only the base rule applies in a stratum without cutoffs. A
    null or empty text has counts of 0 and so fails the base rule.
    """
    annotated, result_cols = _with_verdict(docs, cutoffs, stratum, rules)
    return annotated.withColumns(result_cols).drop(
        *annotated.columns[len(docs.columns) :]
    )


def keep(
    docs: DataFrame,
    cutoffs: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the input rows that :func:`apply_quality_rules` marks as ``kept``, unchanged."""
    annotated, result_cols = _with_verdict(docs, cutoffs, stratum, rules)
    return annotated.where(result_cols["kept"]).drop(
        *annotated.columns[len(docs.columns) :]
    )


def _with_verdict(
    docs: DataFrame, cutoffs: DataFrame, stratum: str, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with temporary columns appended, and the result expressions that use them."""
    join_key, cutoff_map, counts = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    keyed = docs.withColumn(join_key, F.xxhash64(F.col(stratum).cast("string")))
    lookup = cutoffs.select(
        F.xxhash64("stratum").alias(join_key), F.col("cutoffs").alias(cutoff_map)
    )
    annotated = join_lookup(keyed, lookup, [join_key], "left").select(
        keyed["*"],
        cutoff_map,
        text_counts(docs.sparkSession, F.col("text")).alias(counts),
    )
    cutoff_map, counts = F.col(cutoff_map), F.col(counts)
    failures = (
        F.when(rule.rejects(counts, cutoff_map[rule.name]), rule.name) for rule in rules
    )
    failed_rules = F.concat_ws(",", *failures)
    return annotated, {
        **{name: counts[name] for name in COUNTS},
        "base_failed": _base_failed(counts),
        "kept": ~_base_failed(counts) & (failed_rules == ""),
        "failed_rules": failed_rules,
    }


def _base_failed(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _select_cutoffs(
    stratum: dict, rule_sets: list, max_rejection: float, risk: float
) -> dict | None:
    """Select a stratum's cutoffs from its histogram of steps passed, or None if none qualify."""
    histogram = np.zeros((2, len(rule_sets), STEPS + 1), np.int64)
    for bucket in stratum["tallies"]:
        histogram[int(bucket["good"]), bucket["rule_set"], bucket["steps"]] = bucket[
            "count"
        ]
    bad_rejected, good_rejected = histogram.cumsum(axis=2)
    n_good = int(good_rejected[0, -1])

    def passes_binomial_test(setting: tuple[int, int]) -> bool:
        return (
            binomial.binomial_cdf(good_rejected[setting], n_good, max_rejection) <= risk
        )

    grids = (
        [(rule_set, step) for step in range(STEPS)]
        for rule_set in range(len(rule_sets))
    )
    valid_settings = [
        setting for grid in grids for setting in takewhile(passes_binomial_test, grid)
    ]
    if not valid_settings:
        return None
    gain = bad_rejected - good_rejected
    first_best = max(valid_settings, key=gain.item)
    ties = [
        s
        for s in valid_settings
        if s[0] == first_best[0] and gain[s] == gain[first_best]
    ]
    rule_set, step = setting = ties[len(ties) // 2]
    return {
        "stratum": stratum["stratum"],
        "cutoffs": {rule.name: rule.ladder[step] for rule in rule_sets[rule_set]},
        "n_good": n_good,
        "n_good_rejected": good_rejected[setting],
        "rejection_bound": binomial.clopper_pearson_upper(
            good_rejected[setting], n_good, risk
        ),
    }
