"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

A vector's code in a hash table records which side of each of the table's hyperplanes it lies on.
Vectors with the same label and code are candidates, verified by exact cosine similarity. A short
sketch of additional sign bits prefilters the candidates so that few full vectors are shuffled.

Two sources of skew skip pairwise comparison. Exact duplicates are collapsed into one vector with a
count. Near duplicates in a dense cluster (``crowd``), detected by sampling, are known to match from
their cosine similarity to its centre, and are compared only with candidates outside the cluster.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components
from carecensus.distributed.joins import lookup_join, spread_join
from carecensus.llm import tiles
from carecensus.llm.runtime import make_arrow_udf, store
from carecensus.llm.vectors import Crowds, SignHashing, as_matrix, cosine_similarities
from carecensus.sources.workspace import stores_result

# Sample size for detecting dense clusters. Missing a cluster affects runtime but not recall.
_SAMPLE_ROWS = 2_000

_SKETCH = SignHashing(bits=63, tables=4, seed=1)

# A pair is pruned only if its sketches miss the threshold by this many standard errors.
_STANDARD_ERRORS = 5


@stores_result
def embedding_components(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    miss_rate: float = 0.001,
    block_rows: int = 512,
) -> DataFrame:
    """Group ``(vec_id, embedding, label)`` rows into connected components by cosine similarity.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row: the number of other rows it
    matches directly, the minimum id in its component, and whether that id is its own. Vectors only
    match if they have the same label and dimension, and never below ``threshold``. A pair exactly
    at the threshold is missed with probability at most ``miss_rate``, closer pairs far less often.

    A row has no matches if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Duplicate rows count as separate vectors that match each other. A null
    id matches like any other, but is used as the component id only if the component has no other.
    """
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("kind"),
        F.when(_is_comparable(), _digest()).alias("id"),
    )
    distinct = _hash_distinct(keyed_df.where("id IS NOT NULL"), threshold, miss_rate)
    links = store(
        _bucket_edges(distinct, threshold, block_rows).union(
            _dense_cluster_edges(distinct)
        )
    )

    edges = links.where("id != root").select("id", "root").toDF("src", "dst")
    vertices = store(
        distinct.join(connected_components(edges).toDF("id", "component"), "id", "left")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .select(
            "id",
            "smallest",
            F.coalesce("component", "id").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = vertices.groupBy("component").agg(
        F.min("smallest").alias("component_id")
    )
    assignments = spread_join(vertices, component_ids, ["component"])
    # Rows without a digest get their own join key to avoid skew on null keys.
    join_key = F.coalesce("id", F.unhex(F.hex(F.xxhash64("vec_id")))).alias("id")
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return spread_join(
        keyed_df.select("vec_id", join_key), assignments, ["id"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    # Spark orders NaN above infinity, and a null element makes the predicate null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _digest() -> Column:
    halves = (F.hex(F.xxhash64(F.lit(half), "label", "embedding")) for half in range(2))
    return F.unhex(F.concat(*(F.lpad(half, 16, "0") for half in halves)))


def _hash_distinct(df: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Deduplicate vectors, adding each one's count, minimum id, LSH codes, sketch and cluster."""
    spark = df.sparkSession
    max_group_size = df.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    lsh = SignHashing.sized_for(max_group_size, threshold, miss_rate)
    sample = (
        df.orderBy(F.xxhash64("vec_id")).limit(_SAMPLE_ROWS).select("kind", "embedding")
    )
    clusters = Crowds.in_sample(
        *(column.combine_chunks() for column in sample.toArrow()), threshold
    )
    return store(
        df.groupBy("id", "kind")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("smallest"),
            F.first("embedding").alias("embedding"),
        )
        .select(
            "*",
            make_arrow_udf(spark, lsh.codes, "array<long>")("embedding").alias("codes"),
            make_arrow_udf(spark, _SKETCH.codes, "array<long>")("embedding").alias(
                "sketch"
            ),
            make_arrow_udf(spark, clusters.assign, "long")("kind", "embedding").alias(
                "crowd"
            ),
        )
    )


def _bucket_edges(distinct: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return ``(id, root, links)`` edges from LSH buckets; ``links`` is a partial match count."""
    members = distinct.select("*", F.posexplode("codes").alias("table", "code")).select(
        F.struct("table", F.xxhash64("kind", "code")).alias("group"),
        "id",
        "crowd",
        F.lit(1).alias("size"),
    )
    tile_assignments = tiles.assign_tiles(
        members, block_rows, probing=F.col("crowd").isNull()
    )
    candidates = tiles.map_tiles(
        tile_assignments.withColumn("table", F.col("group.table")).drop("group"),
        distinct.select("id", "sketch"),
        partial(_prefilter_tile, threshold=threshold),
        "id binary, tile long, probe boolean, target boolean, table int",
    )
    return tiles.map_tiles(
        store(candidates),
        distinct.select("id", "copies", "embedding", "codes", "crowd"),
        partial(_verify_tile, threshold=threshold),
        "id binary, root binary, links long",
    )


def _dense_cluster_edges(distinct: DataFrame) -> DataFrame:
    """Return edges within dense clusters, in the same column order as :func:`_bucket_edges`."""
    members = distinct.where("crowd IS NOT NULL").select("id", "copies", "crowd")
    totals = members.groupBy("crowd").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(members, totals, ["crowd"]).select(
        "id", "root", F.expr("total - copies")
    )


def _prefilter_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Keep rows in any probe-target pair whose sketches are close in Hamming distance."""
    probes, targets = tiles.probe_target_indices(tile)
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    distances = sum(
        np.bitwise_count(word[probes, None] ^ word[targets]) for word in sketches.T
    )
    n_bits = _SKETCH.bits * _SKETCH.tables
    p_flip = math.acos(threshold) / math.pi
    cutoff = (
        n_bits * p_flip
        + _STANDARD_ERRORS * math.sqrt(n_bits * p_flip * (1 - p_flip))
        + 1
    )
    is_close = (distances <= cutoff) & (probes[:, None] != targets)
    candidates = np.union1d(probes[is_close.any(axis=1)], targets[is_close.any(axis=0)])
    return tile.select(["id", "tile", "probe", "target", "table"]).take(candidates)


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Verify pairs by exact cosine, counting each match only in the first table that finds it."""
    probes, targets = tiles.probe_target_indices(tile)
    matrix = as_matrix(tile["embedding"])
    is_match = (cosine_similarities(matrix[probes], matrix[targets]) >= threshold) & (
        probes[:, None] != targets
    )
    if is_match.any():
        codes = tile["codes"].flatten().to_numpy().reshape(len(tile), -1)
        for earlier_codes in codes.T[: tile["table"][0].as_py()]:
            is_match &= earlier_codes[probes, None] != earlier_codes[targets]

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    n_links[probes] = is_match @ copies[targets]
    # Dense cluster members are never probes, so count their side of each match here too.
    n_links[targets] += (copies[probes] @ is_match) * np.asarray(
        tile["crowd"].is_valid()
    )[targets]
    roots = tiles.find_component_roots(len(tile), probes, targets, is_match)
    matched = np.flatnonzero((n_links > 0) | (roots != np.arange(len(tile))))
    ids = tile["id"]
    return pa.record_batch(
        {
            "id": ids.take(matched),
            "root": ids.take(roots[matched]),
            "links": n_links[matched],
        }
    )
