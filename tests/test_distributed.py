"""Test distributed primitives against brute-force results and check partition balance."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carecensus import settings
from carecensus.distributed.graphs import connected_components, follow_links, page_rank
from carecensus.distributed.joins import HotKeys, lookup_join, spread_join
from carecensus.distributed.sequences import SkewSafeWindow
from carecensus.distributed.similarity import find_similar_pairs
from carecensus.session import session_conf
from carecensus.sources import files
from carecensus.sources.workspace import materialize, shared_dir
from tests.support import (
    assert_same_rows,
    find_connected_components,
    get_physical_plan,
    rows,
)

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key.

    Automatic broadcast joins and AQE are disabled so they cannot mask the skew.
    """
    conf = {
        settings.HOT_KEY_ROWS.key: "500",
        settings.SMALL_INPUT_BYTES.key: "0",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 2_000)
    with session_conf(spark, conf):
        yield spark.range(ROW_COUNT).withColumn("key", key)


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(1_500).select(
        (F.col("id") % 1_000).alias("key"), F.col("id").alias("v")
    )
    assert rows(spread_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_spread_join_splits_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(2_000).toDF("key")
    assert max_partition_size(skewed.join(lookup_df, "key")) > ROW_COUNT / 3
    assert max_partition_size(spread_join(skewed, lookup_df, ["key"])) < ROW_COUNT / 8


def test_spread_join_rejects_mismatched_key_types(spark, skewed):
    lookup_df = spark.range(2_000).select(F.col("id").cast("int").alias("key"))
    with pytest.raises(TypeError, match="different types"):
        spread_join(skewed, lookup_df, ["key"])


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    lookup_df = spark.range(2_000).toDF("key")
    assert "Broadcast" in get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    with session_conf(spark, {settings.BROADCAST_BYTES.key: "1000"}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )


def test_lookup_is_computed_once_for_size_check_and_join(spark, skewed):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    lookup_df = spark.range(2_000).toDF("key").mapInArrow(count_rows, "key long")
    assert lookup_join(skewed, lookup_df, ["key"]).count() > 0
    assert rows_computed.value == 2_000


def test_page_rank_cleans_up_intermediate_results(spark):
    work_dir = f"{shared_dir(spark)}/carecensus/work"
    initial_dirs = set(files.list_names(spark, work_dir))
    edges_df = spark.range(4).selectExpr(
        "id AS src", "(id + 1) % 4 AS dst", "1 AS weight"
    )
    ranks_df = page_rank(
        spark.range(4).toDF("node"), edges_df, iterations=5, damping=0.85
    )
    assert_same_rows(rows(ranks_df), [(node, 0.25) for node in range(4)])
    assert len(set(files.list_names(spark, work_dir)) - initial_dirs) == 1


def test_skew_safe_window_matches_standard_window_and_balances_partitions(skewed):
    skew_safe_window = SkewSafeWindow(["key"], "id")
    window = Window.partitionBy("key").orderBy("id")
    value = F.when(F.col("id") % 5 > 0, F.col("id"))
    # The filter removes every row from some slices of the hot key.
    row_filter = ~F.col("id").between(9_000, 12_000)

    result_df = skew_safe_window.slice(skewed, HotKeys.find(skewed, ["key"])).where(
        row_filter
    )
    result_df = skew_safe_window.with_previous(result_df, "previous", value)
    result_df = skew_safe_window.with_next(result_df, "next", value)
    result_df = skew_safe_window.with_position(result_df, "position")
    result_df = result_df.select("id", "previous", "next", "position")

    expected_columns = (
        expr.over(window) for expr in (F.lag(value), F.lead(value), F.row_number())
    )
    assert rows(result_df) == rows(
        skewed.where(row_filter).select("id", *expected_columns)
    )
    assert max_partition_size(result_df) < ROW_COUNT / 8


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(2_000)] + [
        (3_000, n) for n in range(3_001, 4_500)
    ]
    edges += [
        (rng.randrange(5_000, 7_000), rng.randrange(5_000, 7_000)) for _ in range(1_000)
    ]
    rng.shuffle(edges)
    edges_df = materialize(spark.createDataFrame(edges, "src long, dst long"))
    # Tiny Arrow batches limit the edges a task processes at once, forcing many iterations.
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        labels = rows(connected_components(edges_df))
    assert len(labels) == len({node for edge in edges for node in edge})
    assert find_connected_components(labels) == find_connected_components(edges)
    assert len({component for _, component in labels}) == len(
        find_connected_components(edges)
    )


def test_follow_links_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    cycle_with_tail = [(n, n + 1) for n in range(1_000, 1_100)] + [(1_100, 1_037)]
    links_df = spark.createDataFrame(
        chain + cycle_with_tail + [(2_000, 2_000)], "node int, target int"
    )
    expected = [(node, 300, 300 - node) for node, _ in chain]
    expected += [(node, None, None) for node, _ in cycle_with_tail] + [
        (2_000, None, None)
    ]
    assert rows(follow_links(links_df)) == expected


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    texts = set()
    for length in [*range(2, 12), *range(35, 80, 3), 400, 3_000]:
        chars = rng.choices("ABCDEFGH 12\U0001f3e5\n", k=length)
        for _ in range(12):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                "ABXY", k=rng.randrange(4)
            )
            texts |= {"".join(chars), "".join(chars).lower()}

    trigrams = {
        t: {t.upper()[i : i + 3] for i in range(len(t) - 2)}
        for t in texts
        if len(t) > 2
    }
    scored_pairs = (
        (1, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    df = spark.createDataFrame([(1, text) for text in texts], "city int, line string")
    actual = rows(find_similar_pairs(df, ["city"], "line", threshold))
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[-1] >= threshold])
