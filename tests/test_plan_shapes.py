"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from carecensus import settings
from carecensus.operators import taxonomy
from carecensus.plans import classifications, cohorts, lifecycle, practices, quality
from carecensus.session import session_conf
from tests.support import assert_matches_sql, get_physical_plan, get_job_sql


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(lifecycle.daily_event_counts(spark, sample_dir))
    ((filters, columns),) = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert "StringStartsWith(code_15,20)" in filters and "In(state" in filters
    assert "npi" not in columns and "address_line1" not in columns


def test_classification_lookup_uses_broadcast_without_shuffle(spark, sample_dir):
    conf = {
        settings.SMALL_INPUT_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, conf):
        plan = get_physical_plan(
            classifications.physician_classifications(spark, sample_dir)
        )
    assert ") BroadcastExchange" in plan and ") Exchange" not in plan


def test_largest_practices_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(practices.largest_practices_by_state(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        cohorts.cohort_by_classification,
        cohorts.cohort_rule_comparison,
        quality.registry_validation,
    ],
)
def test_code_list_over_literal_limit_falls_back_to_join(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(taxonomy, "MAX_LITERAL_CODES", 1)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, get_job_sql(job))
