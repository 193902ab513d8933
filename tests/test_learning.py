"""Test the machine learning jobs for held-out accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from carecensus.models.risk import score_snapshot
from carecensus.plans import inputs_sql as sql
from carecensus.plans import learning, lifecycle_sql, reports_sql
from carecensus.plans.inputs import read_tables
from carecensus.sources.output import Output
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_rows,
    sort_rows,
    provider,
    rows,
    run_sql,
    update,
    write_tables,
)


@pytest.fixture
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def count_specialties_by_practice(data_dir: str) -> dict[tuple, Counter]:
    specialty_counts = defaultdict(Counter)
    _, specialty_rows = run_sql(
        data_dir,
        f"SELECT {sql.ADDRESS}, classification FROM {sql.NON_NULL_CLASSIFICATIONS}",
    )
    for row in specialty_rows:
        specialty_counts[row[:6]][row[6]] += 1
    return specialty_counts


def test_risk_model_auc_calibration_and_reuse(spark, large_dir, tmp_path):
    scores = learning.deactivation_risk_scores(
        spark, large_dir, output_dir=tmp_path
    ).toPandas()
    assert area_under_roc(scores.deactivated, scores.risk) >= 0.62
    assert scores.risk.mean() == pytest.approx(scores.deactivated.mean(), rel=0.2)

    model_df = Output(spark, tmp_path).read("model")
    rescored_df = score_snapshot(
        model_df, *read_tables(spark, large_dir, "providers", "taxonomy")
    )
    merged = scores.merge(rescored_df.toPandas(), on="npi", validate="one_to_one")
    assert len(merged) == len(scores) and merged.risk_x.corr(merged.risk_y) > 0.95


def test_risk_labels_and_range(spark, any_dir):
    _, labels = run_sql(
        any_dir,
        f"""SELECT npi, npi IN (SELECT npi FROM provider_updates
                                WHERE {sql.parse_date("deactivation_date")} > DATE '2017-05-07')
            FROM providers""",
    )
    scores = rows(learning.deactivation_risk_scores(spark, any_dir))
    assert [row[:2] for row in scores] == sort_rows(labels)
    assert all(0 <= risk <= 1 for _, _, risk in scores)


def test_risk_score_has_no_label_leakage(spark, tmp_path):
    registry = [provider(n, entity_type="12"[n % 2]) for n in range(30)]
    data_dir = write_tables(tmp_path, providers=registry)
    before = rows(learning.deactivation_risk_scores(spark, data_dir))
    deactivated_provider = provider(0, deactivation_date="06/01/2017")
    add_rows(
        data_dir, "provider_updates", [update(1, "2017-06-01", deactivated_provider)]
    )
    after = rows(learning.deactivation_risk_scores(spark, data_dir))
    assert after[0] == ("0", True, pytest.approx(before[0][2]))
    assert sum(row[2] for row in after) > sum(row[2] for row in before)


def test_forecast_beats_last_value_baseline(spark, large_dir):
    series = rows(learning.active_physician_forecast(spark, large_dir))
    _, observed = run_sql(large_dir, reports_sql.DAILY_ACTIVE_PHYSICIANS)
    assert [row[:3] for row in series] == sort_rows(observed)
    baseline = {
        row[0]: row[-1] for row in run_sql(large_dir, lifecycle_sql.OPENING_BALANCE)[1]
    }
    absolute_error = sum(abs(count - forecast) for _, _, count, forecast in series)
    assert absolute_error < 0.5 * sum(
        abs(count - baseline[state]) for state, _, count, _ in series
    )


def test_forecast_ignores_future_events(spark, tmp_path):
    def make_physician(npi, state, enumeration_date):
        return provider(npi, "207R", state=state, enumeration_date=enumeration_date)

    data_dir = write_tables(tmp_path, providers=[make_physician(1, "FL", "02/28/2017")])
    before = rows(
        learning.active_physician_forecast(spark, data_dir).drop("active_count")
    )
    add_rows(
        data_dir,
        "providers",
        [make_physician(n, n, "03/01/2017") for n in ("FL", "TX")],
    )
    assert (
        rows(learning.active_physician_forecast(spark, data_dir).drop("active_count"))
        == before
    )
    increase_dates = [
        curr[1] for prev, curr in zip(before, before[1:]) if curr[2] > prev[2]
    ]
    assert {day.weekday() for day in increase_dates} == {date(2017, 2, 28).weekday()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_profiles_are_written(
    spark, sample_root, tmp_path, scale
):
    data_dir = str(sample_root / scale)
    assignments = rows(learning.practice_segments(spark, data_dir, output_dir=tmp_path))
    specialty_counts = count_specialties_by_practice(data_dir)
    segments = np.array([row[7] for row in assignments])
    profiles = pd.DataFrame([specialty_counts[row[:6]] for row in assignments]).fillna(
        0
    )
    profiles = profiles.div([row[6] for row in assignments], axis=0)
    centroids = profiles.groupby(segments).mean()

    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assigned_distances = ((profiles - centroids.loc[segments].to_numpy()) ** 2).sum(
        axis=1
    )
    assert (assigned_distances <= distances.min() + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert profiles.assign(segment=segments).duplicated().equals(profiles.duplicated())
    for segment, count, specialty, share in rows(
        Output(spark, tmp_path).read("segment_profiles")
    ):
        assert count == (segments == segment).sum()
        assert specialty is None or share == pytest.approx(
            centroids.loc[segment, specialty]
        )


def test_every_group_practice_is_assigned_a_segment(spark, any_dir):
    assignments = rows(learning.practice_segments(spark, any_dir))
    _, group_practices = run_sql(
        any_dir, f"SELECT * FROM {sql.PRACTICES} WHERE practice_size >= 3"
    )
    assert [row[:7] for row in assignments] == sort_rows(group_practices)
    assert {row[7] for row in assignments} <= set(range(8))


def test_fewer_profiles_than_segments(spark, tmp_path):
    registry = [provider(n, "207R", city="AB"[n % 2]) for n in range(6)]
    taxonomy = [{"code": "207R", "classification": "Internist"}]
    data_dir = write_tables(tmp_path, providers=registry, taxonomy=taxonomy)
    assert [row[7] for row in rows(learning.practice_segments(spark, data_dir))] == [
        0,
        0,
    ]


@pytest.mark.parametrize("min_practices", [10, 100_000])
def test_frequent_itemsets_match_exhaustive_search(spark, any_dir, min_practices):
    baskets = [
        set(counts) for counts in count_specialties_by_practice(any_dir).values()
    ]

    def mine_itemsets(prefix, prefix_baskets):
        for item in set().union(*prefix_baskets):
            matches = [basket for basket in prefix_baskets if item in basket]
            is_frequent = len(matches) >= min_practices and 100 * len(matches) >= len(
                baskets
            )
            if is_frequent and (not prefix or item > prefix[-1]):
                if prefix:
                    yield " | ".join([*prefix, item]), len(prefix) + 1, len(matches)
                yield from mine_itemsets([*prefix, item], matches)

    result_df = learning.frequent_classification_sets(
        spark, any_dir, min_practices=min_practices
    )
    assert rows(result_df) == sort_rows(mine_itemsets([], baskets))


def test_imputed_states_match_unambiguous_city_and_zip(spark, any_dir):
    _, expected = run_sql(
        any_dir,
        """WITH located AS (
               SELECT npi, state, city, left(postal_code, 5) AS zip,
                      coalesce(state IN (SELECT state_code FROM state_names), false) AS known
               FROM providers
               WHERE coalesce(country_code, 'US') = 'US'
                 AND coalesce(city, postal_code) IS NOT NULL)
           SELECT npi, state, clear, (SELECT list(DISTINCT state) FROM located WHERE known)
           FROM located LEFT JOIN (SELECT city, zip, min(state) AS clear FROM located WHERE known
                                   GROUP BY ALL HAVING clear = max(state)) USING (city, zip)
           WHERE NOT known""",
    )
    imputed = rows(learning.state_imputation(spark, any_dir))
    for row, (npi, state, unique_state, known_states) in zip(
        imputed, sort_rows(expected), strict=True
    ):
        assert row[:2] == (npi, state) and row[2] in (
            [unique_state] if unique_state else known_states
        )


def test_state_imputation_falls_back_to_coarser_locations(spark, tmp_path):
    locations = [("ALDER", "11111", "FL"), *[("BIRCH", "22222", "CA")] * 2]
    locations += [
        ("ALDRE", "111119999", "?"),
        (None, "11199", None),
        ("Alder ", None, "fl"),
    ]
    locations += [("CEDAR", "33333", "")]
    registry = [
        provider(n, city=c, postal_code=z, state=s)
        for n, (c, z, s) in enumerate(locations)
    ]
    state_names = [{"state_code": code, "state_name": code} for code in ("FL", "CA")]
    data_dir = write_tables(tmp_path, providers=registry, state_names=state_names)
    predicted = [row[2] for row in rows(learning.state_imputation(spark, data_dir))]
    assert predicted == ["FL", "FL", "FL", "CA"]


def test_predicted_classifications_beat_majority_class_baseline(spark, sample_dir):
    predictions = rows(learning.classification_prediction(spark, sample_dir))
    label_counts = Counter(row[1] for row in predictions if row[1] is not None)
    assert sum(row[1] == row[2] for row in predictions) >= 3 * max(
        label_counts.values()
    )


def test_every_provider_with_address_gets_a_known_classification(spark, any_dir):
    _, expected = run_sql(
        any_dir,
        f"""SELECT npi, classification FROM providers
            LEFT JOIN {sql.select_classification_lookup("taxonomy")} ON code = code_1
            WHERE address_line1 IS NOT NULL""",
    )
    predictions = rows(learning.classification_prediction(spark, any_dir))
    assert [row[:2] for row in predictions] == sort_rows(expected)
    assert {row[2] for row in predictions} <= {
        label for _, label in expected if label is not None
    }


def test_classification_prediction_has_no_label_leakage(spark, tmp_path):
    taxonomy = [{"code": code, "classification": code} for code in "ABC"]
    # Votes from the other providers at this address are tied, so a leaked label would break the tie.
    colleagues = [
        provider(n, code, address_line1="1 ELM ST") for n, code in enumerate("BBCC", 1)
    ]
    for own_code in ("A", "B", "C", None):
        registry = [provider(0, own_code, address_line1="1 ELM ST"), *colleagues]
        data_dir = write_tables(
            tmp_path / str(own_code), providers=registry, taxonomy=taxonomy
        )
        assert rows(learning.classification_prediction(spark, data_dir))[0] == (
            "0",
            own_code,
            "B",
        )


@pytest.mark.parametrize(
    "job", [learning.state_imputation, learning.classification_prediction]
)
def test_skew_handling_does_not_change_predictions(spark, tmp_path, request, job):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    expected = rows(job(spark, data_dir))
    request.getfixturevalue("as_if_large")
    assert rows(job(spark, data_dir)) == expected
