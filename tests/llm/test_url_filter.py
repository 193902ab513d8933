"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carecensus.llm import jobs, jobs_sql
from carecensus.llm.bloom_cascade import BloomCascade
from carecensus.llm.url_filter import apply_url_rules
from tests.support import get_physical_plan, rows

RULES_SCHEMA = "host string, path string, verdict string"


def test_job_matches_reference_sql_without_join_or_shuffle(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{corpus_dir}/pages.parquet"))
        expected = connection.sql(jobs_sql.URL_VERDICTS).fetchall()
    verdicts_df = jobs.url_verdicts(spark, corpus_dir)
    assert Counter(rows(verdicts_df)) == Counter(expected)
    assert "Join" not in get_physical_plan(
        verdicts_df
    ) and "Exchange" not in get_physical_plan(verdicts_df)


def test_bloom_cascade_is_exact_with_undersized_filters(spark):
    universe_df = spark.range(6000).toDF("key")
    members_df = universe_df.where("key % 3 = 0")
    cascade = BloomCascade.build(
        members_df, universe_df.union(members_df), bits_per_key=3
    )
    is_member = cascade.contains_each(spark, F.array("key"))[0]
    assert len(cascade.levels) > 4
    assert rows(universe_df.where(is_member)) == rows(members_df)
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


def test_random_rules_and_blocklist_match_brute_force(spark):
    rng = random.Random(0)

    def make_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )

    def make_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (make_host(2), make_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    rules += [("b.b", "/x", "allow"), ("b.b", "/x", "block")]
    blocklist = [make_host(2) for _ in range(12)]
    urls = [(make_host(1), make_path()) for _ in range(1500)]
    expected = []
    for host, path in urls:
        domains = {host.split(".", n)[-1] for n in range(4)}
        matching_rules = [
            (h, p, v) for h, p, v in rules if h in domains and path.startswith(p)
        ]
        ranked_rules = [
            (len(h + p), len(h), verdict, h + p) for h, p, verdict in matching_rules
        ]
        fallback = 0, 0, "block" if domains & {*blocklist} else "allow", None
        expected.append((host, path, *max(ranked_rules, default=fallback)[2:]))

    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    verdicts_df = apply_url_rules(
        spark.createDataFrame([(f"https://{h}{p}?q",) for h, p in urls], "url string"),
        spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA),
        spark.createDataFrame(
            [(h.upper(),) for h in blocklist] + [(None,)], "host string"
        ),
    )
    assert Counter(
        rows(verdicts_df.select("host", "path", "verdict", "rule"))
    ) == Counter(expected)


def test_allows_all_urls_without_rules_or_blocklist(spark):
    pages_df = spark.createDataFrame([("http://a.b/c",)], "url string")
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame([], RULES_SCHEMA))
    assert rows(verdicts_df.drop("url")) == [("a.b", "/c", None, "allow")]
