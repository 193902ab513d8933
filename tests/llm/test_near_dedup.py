import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from carecensus.llm import bag_minhash, jobs
from carecensus.llm.arrays import offsets
from carecensus.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from carecensus.llm.words import Bags
from tests.llm.corpus import (
    make_documents_df,
    jaccard,
    generate_text,
    replace_words,
    make_shingles,
    split_words,
)
from tests.support import find_connected_components, read_rows, rows


def brute_force_dedup(docs: list[tuple]) -> Counter:
    tokenized = [
        (doc_id, split_words((text or "").lower()))
        for doc_id, text in docs
        if doc_id is not None
    ]
    bags = [Counter(make_shingles(words) or [tuple(words)]) for _, words in tokenized]
    inverted_index = defaultdict(list)
    for i, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(i)
    candidates = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    edges = [
        (tokenized[a][0], tokenized[b][0])
        for a, b in candidates
        if jaccard(bags[a], bags[b]) >= 0.8
    ]
    components = find_connected_components(
        edges + [(doc_id, doc_id) for doc_id, _ in tokenized]
    )
    class_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return Counter(
        (doc_id, class_ids.get(doc_id), class_ids.get(doc_id) == doc_id)
        for doc_id, _ in docs
    )


def sign(bags: list[dict], size: int) -> np.ndarray:
    elements = np.array([element for bag in bags for element in bag], np.uint64)
    counts = np.array([count for bag in bags for count in bag.values()])
    return bag_minhash.compute_signatures(
        Bags(elements, counts, offsets(list(map(len, bags)))), size
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ([1], [3]),
        ([5, 0, 2], [6, 1, 2]),
        ([1000, 7], [700, 9]),
        ([1] * 90, [1] * 72 + [0] * 18),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(a, b):
    rng, bags = random.Random(0), []
    for _ in range(300):
        elements = [rng.getrandbits(48) for _ in a]
        bags += [+Counter(dict(zip(elements, weights))) for weights in (a, b)]
    signatures = sign(bags, 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    exact = jaccard(*bags[:2])
    assert estimates.mean() == pytest.approx(exact, abs=0.01)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 128, rel=0.3)


def test_signature_is_independent_of_batch():
    bag = {11: 3, 12: 1, 13: 70}
    assert (sign([bag], 64)[0] == sign([{5: 1}, bag, {11: 900}], 64)[1]).all()


def test_job_matches_brute_force(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    actual = jobs.minhash_near_dedup(spark, corpus_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(docs)


def test_small_blocks_handle_dense_cluster_with_outliers_and_chains(spark):
    rng = random.Random(0)
    original = generate_text(150, "crowd")
    texts = [
        replace_words(original, rng.sample(range(150), n % 7), n) for n in range(140)
    ]
    texts += [replace_words(original, range(5, 12 * n, 12), "chain") for n in range(12)]
    texts += [
        replace_words(texts[n], [rng.randrange(150)], -n) for n in range(6, 140, 7)
    ]
    rng.shuffle(texts)
    actual = near_duplicate_classes(
        make_documents_df(spark, texts), block_rows=8
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(list(enumerate(texts)))
    assert 20 < sum(row.kept for row in actual) < 100


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive(spark):
    phrase = generate_text(20, "refrain") + " "
    words = generate_text(104, "edge").split()
    texts = [phrase * 10, (phrase * 9).upper(), phrase * 3]
    texts += [" ".join(words), "\n".join(words[:84]), " ".join(words[21:])]
    result_df = near_duplicate_classes(make_documents_df(spark, texts))
    assert [class_id for _, class_id, _ in rows(result_df)] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_duplicate_class(spark, as_if_large):
    a = generate_text(100, "a")
    b = generate_text(100, "b")
    docs = [
        (2, a),
        (1, replace_words(a, [0])),
        (3, b),
        (3, b),
        (4, b),
        (None, b),
        (None, b),
    ]
    assert rows(drop_near_duplicates(make_documents_df(spark, docs))) == [
        *docs[1:3],
        *docs[5:],
    ]
