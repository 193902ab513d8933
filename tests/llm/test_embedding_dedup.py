from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carecensus.llm import jobs
from carecensus.llm.embedding_dedup import embedding_components
from carecensus.llm.vectors import Crowds, SignHashing
from tests.support import find_connected_components, read_rows


def brute_force_dedup(vectors: list[tuple]) -> Counter:
    unit_vectors = {}
    for i, (_, embedding, label) in enumerate(vectors):
        values = np.array(embedding or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[i] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (a, b)
        for a, (key_a, vector_a) in unit_vectors.items()
        for b, (key_b, vector_b) in unit_vectors.items()
        if a != b and key_a == key_b and vector_a @ vector_b >= 0.93
    ]
    degrees = Counter(a for a, _ in edges)
    expected = Counter()
    for component in find_connected_components(
        edges + [(i, i) for i in range(len(vectors))]
    ):
        ids = {i: vectors[i][0] for i in component}
        min_id = min(
            (vec_id for vec_id in ids.values() if vec_id is not None), default=None
        )
        expected.update(
            (ids[i], degrees[i], min_id, ids[i] == min_id) for i in component
        )
    return expected


def test_job_matches_brute_force(spark, corpus_dir):
    records = read_rows(corpus_dir, "embeddings")
    expected = brute_force_dedup(
        [(row["vec_id"], row["embedding"], row["label"]) for row in records]
    )
    assert (
        Counter(map(tuple, jobs.embedding_near_dedup(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("spread, miss_rate", [(0.03, 0.001), (0.045, 1e-6)])
def test_small_blocks_handle_clusters_chains_and_duplicates(spark, spread, miss_rate):
    rng = np.random.default_rng(0)
    centre, *plane = np.linalg.qr(rng.normal(size=(16, 3)))[0].T
    cluster = centre + spread * rng.normal(size=(150, 16))
    chain = [
        np.cos(angle) * plane[0] + np.sin(angle) * plane[1]
        for angle in np.arange(0, 3, 0.25)
    ]
    points = [*cluster, *[cluster[0]] * 40, *chain, *rng.normal(size=(60, 16))]
    ids = rng.permutation(len(points)).tolist()
    vectors = [(ids[i], point.tolist(), int(i < 30)) for i, point in enumerate(points)]
    df = spark.createDataFrame(
        vectors, "vec_id long, embedding array<double>, label int"
    )
    actual = embedding_components(df, miss_rate=miss_rate, block_rows=16).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(vectors)


def test_dense_cluster_members_are_similar_only_within_their_cluster():
    rng = np.random.default_rng(2)
    angles = np.repeat([0, 0.4, 1.5], 100) + 0.08 * rng.normal(size=300)
    vectors = pa.array(np.column_stack([np.cos(angles), np.sin(angles)]).tolist())
    keys = pa.array([7] * 300)
    clusters = (
        Crowds.in_sample(keys, vectors, 0.93)
        .assign(keys, vectors)
        .fill_null(-1)
        .to_numpy()
    )
    angles = angles[clusters >= 0]
    clusters = clusters[clusters >= 0]
    assert len(set(clusters)) == 2
    assert (
        (np.cos(angles[:, None] - angles) >= 0.93) == (clusters[:, None] == clusters)
    ).all()


@pytest.mark.parametrize("rows", [100, 10**10])
def test_pairs_at_threshold_collide_for_any_corpus_size(rows):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(4000, 64, 2)))[0]
    left = bases[:, :, 0]
    right = bases @ [0.93, np.sqrt(1 - 0.93**2)]
    lsh = SignHashing.sized_for(rows, 0.93, miss_rate=0.001)
    codes = [
        np.array(lsh.codes(pa.array(list(side))).to_pylist()) for side in (left, right)
    ]
    assert (codes[0] == codes[1]).any(axis=1).mean() >= 0.996
