"""Machine learning jobs on registry data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carecensus.defaults import REPORT_STATES, SERIES_END, SERIES_START, SNAPSHOT_DAY
from carecensus.models import forecast, practice_mix, risk, votes
from carecensus.operators import lifecycle, practices
from carecensus.plans.inputs import (
    read_physicians,
    read_physicians_and_taxonomy,
    read_tables,
)
from carecensus.sources.output import Output


def deactivation_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
    folds: int = 3,
) -> DataFrame:
    """Train a model on the snapshot to predict provider deactivations in the following months.

    Updates supply only the labels, and each ``risk`` is an out-of-fold prediction. A ``model``
    trained on all rows is saved; ``models.risk.score_snapshot`` applies it to later data.
    """
    providers, updates, taxonomy = read_tables(
        spark, data_dir, "providers", "provider_updates", "taxonomy"
    )
    labelled = risk.with_deactivation_label(
        risk.build_provider_features(providers, taxonomy), updates, snapshot_day
    )
    model, scores = risk.train_and_score(labelled, folds)
    Output.for_job(spark, "deactivation_risk_scores", output_dir).publish(model=model)
    return scores.select("npi", "deactivated", "risk")


def active_physician_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    states: Sequence[str] = REPORT_STATES,
    start: date = SERIES_START,
    end: date = SERIES_END,
    weeks: int = 52,
) -> DataFrame:
    """Forecast daily active physician counts and return them alongside the actuals."""
    events = lifecycle.count_events(read_physicians(spark, data_dir, states))
    return forecast.forecast_active(events, start, end, weeks)


def practice_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_size: int = 3,
    segments: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster group practices by their mix of classifications.

    Writes each segment's size and mean mix to ``segment_profiles``.
    """
    classification_counts = practices.count_practice_classifications(
        *read_physicians_and_taxonomy(spark, data_dir)
    )
    group_practices = classification_counts.where(
        classification_counts["practice_size"] >= min_size
    )
    segmented = practice_mix.segment_practices(group_practices, segments, seed)
    output = Output.for_job(spark, "practice_segments", output_dir)
    output.publish(segment_profiles=practice_mix.segment_profiles(segmented))
    return segmented.drop("holders")


def frequent_classification_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_practices: int = 10,
    min_share: float = 0.01,
) -> DataFrame:
    """Find frequent itemsets of classifications offered by the same practice."""
    classification_counts = practices.count_practice_classifications(
        *read_physicians_and_taxonomy(spark, data_dir)
    )
    return practice_mix.find_frequent_itemsets(
        classification_counts, min_practices, min_share
    )


def state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid state values for domestic providers."""
    return votes.impute_states(
        *read_tables(spark, data_dir, "providers", "state_names")
    )


def classification_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each provider's first classification from its practice and credential.

    Covers providers with missing or unknown codes. A row's prediction never uses its own codes.
    """
    return votes.predict_classifications(
        *read_tables(spark, data_dir, "providers", "taxonomy")
    )
