from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from carecensus.llm import jobs
from carecensus.llm.neighbour_classifier import NeighbourClassifier
from tests.llm.corpus import make_documents_df, generate_text, write_corpus
from tests.support import read_rows, rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


def fit(spark, texts: list, labels: list, **options) -> NeighbourClassifier:
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    return NeighbourClassifier.fit(
        make_documents_df(spark, texts), labels_df, **options
    )


def test_scores_every_row(spark, corpus_dir):
    scored = jobs.quality_classification(spark, corpus_dir).collect()
    documents = read_rows(corpus_dir, "documents")
    assert Counter(row.doc_id for row in scored) == Counter(
        row["doc_id"] for row in documents
    )
    for row in scored:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.held_out == is_held_out(row.doc_id)


def test_held_out_accuracy_for_both_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    held_out = (
        jobs.quality_classification(spark, sample_dir).where("held_out").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        assert len(is_correct) > 10 and np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (n, generate_text(30, n) + " $$$" * (n % 2 * 20), "en") for n in range(60)
    ]
    results = []
    for flip in (False, True):
        labels = [(n, (n + (flip and is_held_out(n))) % 2) for n in range(60)]
        data_dir = write_corpus(
            tmp_path / str(flip), documents=documents, labels=labels
        )
        results.append(rows(jobs.quality_classification(spark, data_dir)))
    assert results[0] == results[1]


def test_scores_match_brute_force_knn_on_capped_sample(spark):
    texts = [generate_text(20 + n % 50, n) for n in range(400)]
    model = fit(
        spark, texts, [n % 2 for n in range(400)], max_examples=100, neighbours=5
    )
    assert len(model.labels) == 100

    expected = []
    for vector in model.embed(pa.array(texts)):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:5]
        expected.append(
            sum(w * label for w, label in nearest) / sum(w for w, _ in nearest)
        )
    scored = rows(
        model.score(make_documents_df(spark, texts)).select("doc_id", "score")
    )
    assert [score for _, score in scored] == pytest.approx(expected, abs=1e-4)


def test_includes_tied_neighbours_and_scores_empty_texts_with_mean_label(spark):
    docs = make_documents_df(spark, ["same words", None, " "])
    model = fit(
        spark, ["same words"] * 4 + ["#### 1234"], [1, 0, 0, 0, 1], neighbours=1
    )
    assert [row[2] for row in rows(model.score(docs))] == pytest.approx(
        [0.25, 0.4, 0.4]
    )
    assert [row[2:] for row in rows(fit(spark, [], []).score(docs))] == [(0.5, 1)] * 3
