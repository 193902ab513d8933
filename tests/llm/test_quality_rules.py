import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecensus.llm import binomial, jobs, quality_rules
from tests.llm.corpus import generate_text, make_shingles, split_words
from tests.support import read_rows, rows


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = make_shingles(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_labelled_df(spark, examples: list[tuple]):
    """Build a DataFrame from ``(text, lang, label)`` rows, usable as both documents and labels."""
    records = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    return spark.createDataFrame(
        records, "doc_id long, text string, lang string, label int"
    )


def test_counts_match_brute_force(spark, corpus_dir):
    actual = jobs.quality_rule_verdicts(spark, corpus_dir).collect()
    docs = read_rows(corpus_dir, "documents")
    expected = Counter(
        (row["doc_id"], *brute_force_counts(row["text"])) for row in docs
    )
    assert Counter(row[:7] for row in actual) == expected
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_rules_reject_low_quality_documents_that_pass_base_rule(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    verdicts = (
        jobs.quality_rule_verdicts(spark, data_dir).where("NOT base_failed").collect()
    )
    bad_kept, good_kept = (
        [row.kept for row in verdicts if labels.get(row.doc_id) == n] for n in (0, 1)
    )
    assert np.mean(bad_kept) < 0.02 and np.mean(good_kept) > 0.99


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 59), (3, 200), (40, 400), (7, 7)]
)
def test_binomial_cdf_and_upper_bound_are_exact(events, trials):
    def reference_cdf(rate: float) -> float:
        counts = range(events + 1)
        return sum(
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n) for n in counts
        )

    assert binomial.binomial_cdf(events, trials, 0.05) == pytest.approx(
        reference_cdf(0.05)
    )
    bound = binomial.clopper_pearson_upper(events, trials, 0.01)
    assert (
        bound == 1 if events == trials else reference_cdf(bound) == pytest.approx(0.01)
    )


def test_cutoffs_are_calibrated_per_stratum_and_require_enough_distinct_samples(spark):
    def make_examples(lang, count: int, transform) -> list[tuple]:
        positives = [
            (transform(generate_text(60, f"{lang}{n}")), lang, 1) for n in range(count)
        ]
        return positives + [
            (transform(generate_text(60, n)).replace(" ", "### "), lang, 0)
            for n in range(5)
        ]

    docs_df = make_labelled_df(
        spark,
        make_examples("plain", 200, str)
        + make_examples(None, 200, str.upper)
        + make_examples("rare", 30, str)
        + make_examples("copied", 1, str) * 200,
    )
    cutoffs_df = quality_rules.calibrate(docs_df, docs_df)
    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert by_stratum.keys() == {"plain", None}
    assert (
        "capitals" in by_stratum["plain"].cutoffs
        and "capitals" not in by_stratum[None].cutoffs
    )
    assert by_stratum["plain"].rejection_bound == pytest.approx(
        1 - (0.05 / (4 * 8)) ** (1 / 200)
    )

    rejected_df = quality_rules.apply_quality_rules(docs_df, cutoffs_df).where(
        "NOT kept"
    )
    assert rows(rejected_df.groupBy("lang", "label", "failed_rules").count()) == [
        ("plain", 0, "symbols", 5),
        (None, 0, "symbols", 5),
    ]


def test_rejection_bound_holds_on_unseen_data_when_classes_overlap(spark):
    rng = random.Random(0)

    def sample_examples(count: int, mean_symbols: int, label: int) -> list[tuple]:
        suffixes = ("#" * int(rng.expovariate(1 / mean_symbols)) for _ in range(count))
        return [
            (generate_text(60, rng.random()) + suffix, "en", label)
            for suffix in suffixes
        ]

    holdout_df = make_labelled_df(
        spark, sample_examples(1500, 10, 1) + sample_examples(3000, 40, 0)
    )
    cutoffs_df = quality_rules.calibrate(holdout_df, holdout_df)
    verdicts_df = quality_rules.apply_quality_rules(
        make_labelled_df(spark, sample_examples(4000, 10, 1)), cutoffs_df
    )
    assert 0.95 <= verdicts_df.agg(F.avg(F.col("kept").cast("int"))).first()[0] < 0.995
