import random
import re
from collections import Counter

import pytest

from carecensus.llm import jobs, license_scan
from carecensus.llm.license_scan import find_matching_blocks, scan_licenses
from carecensus.llm.license_templates import TEMPLATES, Template
from carecensus.llm.runtime import store
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_physical_plan, read_rows, rows


def brute_force_base(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in phrases.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({m[1] for m in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_job_matches_brute_force_without_python_udfs(spark, corpus_dir, monkeypatch):
    def store_spy(df):
        plans.append(get_physical_plan(df))
        return store(df)

    plans = []
    monkeypatch.setattr(license_scan, "store", store_spy)
    result_df = jobs.license_scan(spark, corpus_dir)
    actual = result_df.collect()
    docs = read_rows(corpus_dir, "documents")
    expected = Counter((row["doc_id"], *brute_force_base(row["text"])) for row in docs)
    assert Counter(row[:6] for row in actual) == expected
    for row in actual:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join(plans) + get_physical_plan(result_df)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(30)]
    notices = [rng.sample(vocabulary[:20], size) for size in (1, 3, 5, 6, 10, 10)]
    texts = [
        rng.choices(vocabulary, range(30, 0, -1), k=rng.randint(0, 70))
        for _ in range(80)
    ]
    expected = [
        (doc_id, start, str(template_id), overlap)
        for doc_id, words in enumerate(texts)
        for start in range(0, max(len(words) - 10, 1), 10)
        for template_id, notice in enumerate(notices)
        if (overlap := len({*notice} & {*words[start : start + 20]})) / len(notice)
        >= threshold
    ]
    templates = [
        Template(str(n), "", " ".join(notice)) for n, notice in enumerate(notices)
    ]
    matches_df = find_matching_blocks(
        make_documents_df(spark, map(" ".join, texts)), templates, threshold
    )
    assert (
        rows(matches_df.select("doc_id", "block_start", "label", "overlap")) == expected
    )


def test_labels_notices_at_any_position(spark):
    notices = {
        "Released under the\nMIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY 4.0; all rights reserved": "cc-by,reserved",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the Apache Licence, Version 2.0": "apache-2.0",
        TEMPLATES[4].text.replace("binary", "compiled"): "bsd",
        "The driving license lay under the seat.": "",
    }
    texts = [
        f"{generate_text(37 * n, n)} {notice} {generate_text(50, n)}"
        for n, notice in enumerate(notices)
    ]
    actual = rows(
        scan_licenses(make_documents_df(spark, texts)).select(
            "doc_id", "labels", "score"
        )
    )
    assert [labels for _, labels, _ in actual] == list(notices.values())
    assert [score for _, _, score in actual] == [1, 1, 1, 1, 7 / 8, 18 / 19, 0]


def test_separate_notices_in_same_license_family_keep_their_labels(spark):
    cc = "Licensed under CC {} 4.0."
    gnu = "Licensed under the GNU {} General Public License."
    notices = {
        f"{cc.format('BY-SA')} Images {cc.format('BY-NC')}": "cc-by,cc-by-nc,cc-by-sa",
        f"{cc.format('BY-NC-SA')} {cc.format('BY-ND')}": "cc-by,cc-by-nc-sa,cc-by-nd",
        f"{cc.format('BY-NC-SA')} {cc.format('BY-NC-SA')}": "cc-by,cc-by-nc-sa",
        f"{gnu.format('Lesser')} {gnu.format('Affero')}": "agpl,gpl,lgpl",
    }
    actual = rows(
        scan_licenses(make_documents_df(spark, list(notices))).select(
            "doc_id", "labels"
        )
    )
    assert [labels for _, labels in actual] == list(notices.values())
