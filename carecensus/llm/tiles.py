"""Pairwise comparison within candidate groups of any size, without materializing the pairs.

Each group is split into blocks of bounded size, and a task compares one tile at a time: a block of
probes against a block of targets. For each member, it emits only the root of its connected
component within the tile. Members are ``(group, id, size)`` rows; the payloads to compare are in a
separate table keyed by ``id``, and are joined only for members that have a candidate pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components
from carecensus.distributed.joins import spread_join
from carecensus.llm.runtime import coalesce_batches, map_batches, runs, store
from carecensus.sources.workspace import stores_result

# Takes a tile and its probe and target row indices; returns a mask of the matching pairs.
Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# Number of members replicated to every block of their group to connect the blocks.
_PIVOTS = 3

_SIDES = ("probe", "target")


def assign_tiles(members: DataFrame, block_size: int, probing: Column) -> DataFrame:
    """Assign tiles so each ``probing`` member is paired with each group member in exactly one.

    Returns ``(group, id, tile, probe, target)``. Single-member groups get no tile.
    """
    members = members.withColumn("probing", probing)
    grids = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("members"),
            _block_count(F.when(F.col("probing"), F.col("size")), block_size).alias(
                "lines"
            ),
            _block_count(F.col("size"), block_size).alias("columns"),
        )
        .where("members > 1 AND lines > 0")
    )
    grid_row = _block_id("lines")
    grid_col = _block_id("columns")
    probe_cells = F.transform(
        _index_range("columns"), lambda j: grid_row * F.col("columns") + j
    )
    target_cells = F.transform(
        _index_range("lines"), lambda i: i * F.col("columns") + grid_col
    )
    cells = F.when(
        F.col("probing"), F.array_union(probe_cells, target_cells)
    ).otherwise(target_cells)
    return (
        spread_join(members, grids, ["group"])
        .withColumn("cell", F.explode(cells))
        .select(
            "group",
            "id",
            F.xxhash64("group", "cell").alias("tile"),
            (F.col("probing") & (F.expr("cell DIV columns") == grid_row)).alias(
                "probe"
            ),
            (F.col("cell") % F.col("columns") == grid_col).alias("target"),
        )
    )


def map_tiles(
    tiles: DataFrame,
    payloads: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *sort_cols: Column,
) -> DataFrame:
    """Apply a function to each tile, with its members' payload columns attached."""
    partitioned = tiles.join(payloads, "id").repartition("tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile", *sort_cols, "id"),
        lambda batches: coalesce_batches(map(function, runs(batches, "tile"))),
        schema,
    )


def probe_target_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's probes and targets."""
    is_probe, is_target = (tile[side].to_numpy(zero_copy_only=False) for side in _SIDES)
    return np.flatnonzero(is_probe), np.flatnonzero(is_target)


def find_component_roots(
    n_rows: int, probes: np.ndarray, targets: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component."""
    probe_indices, target_indices = np.nonzero(adjacency)
    src = probes[probe_indices]
    dst = targets[target_indices]
    roots = np.arange(n_rows)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


@stores_result
def spanning_links(
    members: DataFrame, payloads: DataFrame, compare: Comparison, block_size: int
) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all within-group matches.

    Each block is first compared with itself and its group's pivots, which fully resolves
    single-block groups. In larger groups, members that share the most common root need not be
    compared with each other, so a large cluster of near duplicates takes linear work. Every other
    member is compared with the whole group.
    """

    def find_tile_roots(tile: pa.RecordBatch) -> pa.RecordBatch:
        probes, targets = probe_target_indices(tile)
        roots = find_component_roots(
            len(tile), probes, targets, compare(tile, probes, targets)
        )
        return tile.select(["tile", "id"]).append_column("root", tile["id"].take(roots))

    schema = "tile long, id long, root long"
    blocks = store(_blocks_with_pivots(members, block_size))
    diagonal_tiles = blocks.select(
        "tile", "id", "pivot", *(F.lit(True).alias(s) for s in _SIDES)
    )
    tile_roots = store(
        map_tiles(diagonal_tiles, payloads, find_tile_roots, schema, F.desc("pivot"))
    )

    if not (split_groups := blocks.where("blocks > 1")).isEmpty():
        member_roots = split_groups.join(tile_roots, ["tile", "id"]).groupBy(
            "group", "id", "size"
        )
        member_roots = store(member_roots.agg(F.min("root").alias("root")))
        most_common_root = F.max_by("root", F.struct("count", "root")).alias(
            "commonest"
        )
        largest_components = (
            member_roots.groupBy("group", "root")
            .count()
            .groupBy("group")
            .agg(most_common_root)
        )
        is_probe = F.col("root") != F.col("commonest")
        tiles = assign_tiles(
            spread_join(member_roots, largest_components, ["group"]),
            block_size,
            is_probe,
        )
        tile_roots = tile_roots.union(
            map_tiles(tiles.drop("group"), payloads, find_tile_roots, schema)
        )
    return store(
        tile_roots.where("id != root")
        .select("id", "root")
        .toDF("src", "dst")
        .distinct()
    )


@stores_result
def smallest_in_component(edges: DataFrame) -> DataFrame:
    """Map each node of undirected ``(src, dst)`` edges to the smallest node in its component.

    Returns ``(node, smallest)``.
    """
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return spread_join(components, min_nodes, ["component"]).select("node", "smallest")


def _blocks_with_pivots(members: DataFrame, block_size: int) -> DataFrame:
    multi_member_groups = members.groupBy("group").count().where("count > 1")
    members = store(spread_join(members, multi_member_groups, ["group"], "left_semi"))
    pivots = (F.min_by("id", F.xxhash64("id", F.lit(seed))) for seed in range(_PIVOTS))
    groups = members.groupBy("group").agg(
        _block_count(F.col("size"), block_size).alias("blocks"),
        F.array(*pivots).alias("pivots"),
    )
    block_ids = F.when(F.col("pivot"), _index_range("blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    return (
        spread_join(members, groups, ["group"])
        .withColumn("pivot", F.array_contains("pivots", F.col("id")))
        .withColumn("block", F.explode(block_ids))
        .withColumn("tile", F.xxhash64("group", "block"))
        .select("group", "id", "size", "blocks", "pivot", "tile")
    )


def _block_count(size: Column, block_size: int) -> Column:
    return F.least(F.ceil(F.sum(size) / block_size), F.count(size))


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(block_count_col))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)
