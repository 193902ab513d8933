"""Logistic regression model for the risk of provider deactivation after the snapshot.

Each provider has a few categorical features (``traits``), such as ``entity_type=2``. Providers are
aggregated by feature combination, so training iterates over weighted counts instead of the full
registry. The model is an interpretable scorecard with one weight per feature.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join, spread_join
from carecensus.functions.addresses import address
from carecensus.functions.arrays import literal_array
from carecensus.functions.codes import as_flag, leading_slot_count
from carecensus.functions.dates import parse_date
from carecensus.schema import ORGANISATION_ENTITY_TYPE
from carecensus.session import run_concurrently
from carecensus.sources.workspace import materialize

Scorecard = Mapping[str, float]

_INTERCEPT = "intercept"
_LARGEST_SIZE_CLASS = 6
_LARGEST_CODE_COUNT = 3


def build_provider_features(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build ``(npi, traits)`` feature rows using only snapshot data."""
    base_features = providers.select(
        "npi",
        "code_1",
        F.xxhash64(address()).alias("practice"),
        (F.col("entity_type") == ORGANISATION_ENTITY_TYPE).alias("organisation"),
        F.least(leading_slot_count(), F.lit(_LARGEST_CODE_COUNT)).alias("codes"),
        parse_date("deactivation_date").isNotNull().alias("was_deactivated"),
        parse_date("reactivation_date").isNotNull().alias("was_reactivated"),
    )
    size_class = F.least(F.floor(F.log2(F.count("*"))), F.lit(_LARGEST_SIZE_CLASS))
    practice_sizes = base_features.groupBy("practice").agg(
        size_class.alias("log2_address_size")
    )
    categories = (
        taxonomy.groupBy("code").agg(F.max("category")).toDF("code_1", "category")
    )
    with_sizes = spread_join(base_features, practice_sizes, ["practice"])
    features = lookup_join(with_sizes, categories, ["code_1"], "left").drop(
        "code_1", "practice"
    )
    traits = (
        F.concat_ws("=", F.lit(name), name)
        for name in features.columns
        if name != "npi"
    )
    return features.select("npi", F.array(*traits).alias("traits"))


def with_deactivation_label(
    features: DataFrame, updates: DataFrame, snapshot_date: date
) -> DataFrame:
    """Add a ``deactivated`` label: whether an update has a deactivation date after the snapshot."""
    deactivated_npis = (
        updates.where(parse_date("deactivation_date") > snapshot_date)
        .select("npi")
        .distinct()
    )
    labelled = features.join(
        deactivated_npis.withColumn("deactivated", F.lit(True)), "npi", "left"
    )
    return labelled.withColumn("deactivated", as_flag(F.col("deactivated")))


def train_and_score(labelled: DataFrame, num_folds: int) -> tuple[DataFrame, DataFrame]:
    """Return a ``(trait, weight)`` model fit on all rows, and the rows with out-of-fold ``risk``.

    Each row is scored by a model trained only on the other folds.
    """
    if num_folds < 2:
        raise ValueError(f"Held-out scores need at least 2 folds, not {num_folds}.")
    spark, fold = labelled.sparkSession, F.col("fold")
    rows = materialize(
        labelled.withColumn("fold", F.pmod(F.xxhash64("npi"), F.lit(num_folds)))
    )
    counts = materialize(rows.groupBy("traits", "deactivated", fold).count())
    vocabulary = counts.select(F.explode("traits").alias("trait")).agg(
        F.collect_set("trait")
    )
    traits = sorted(vocabulary.first()[0])

    training_sets = [
        counts,
        *(counts.where(fold != held_out) for held_out in range(num_folds)),
    ]
    full_model, *fold_models = run_concurrently(
        spark, *(partial(_fit_scorecard, df, traits) for df in training_sets)
    )
    weights = F.array(*map(_scorecard_to_map, fold_models))[fold]
    return _scorecard_to_df(spark, full_model), rows.withColumn(
        "risk", _risk_score(weights)
    ).drop("fold")


def score_snapshot(
    model: DataFrame, providers: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return ``(npi, risk)`` for a snapshot from a saved model. Unseen features get zero weight."""
    weights = _scorecard_to_map(dict(model.select("trait", "weight").collect()))
    return build_provider_features(providers, taxonomy).select(
        "npi", _risk_score(weights).alias("risk")
    )


def _fit_scorecard(cells: DataFrame, traits: Sequence[str]) -> Scorecard:
    if not traits:
        return {_INTERCEPT: 0.0}
    # Add one featureless example per class so the fit is defined even if a class is missing.
    prior = cells.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id").cast("boolean"), F.lit(1)
    )
    examples = cells.select("traits", "deactivated", "count").union(prior)
    encoder = CountVectorizerModel.from_vocabulary(list(traits), "traits", "features")
    encoded = encoder.transform(examples).withColumn(
        "label", F.col("deactivated").cast("int")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(encoded)
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(traits, map(float, model.coefficients))),
    }


def _risk_score(weights: Column) -> Column:
    def add_weight(log_odds: Column, trait: Column) -> Column:
        return log_odds + F.coalesce(F.try_element_at(weights, trait), F.lit(0.0))

    return 1 / (1 + F.exp(-F.aggregate("traits", weights[_INTERCEPT], add_weight)))


def _scorecard_to_map(scorecard: Scorecard) -> Column:
    weights = literal_array(scorecard.values(), "double")
    return F.map_from_arrays(literal_array(scorecard, "string"), weights)


def _scorecard_to_df(spark: SparkSession, scorecard: Scorecard) -> DataFrame:
    entries = F.explode(_scorecard_to_map(scorecard)).alias("trait", "weight")
    return spark.range(1, numPartitions=1).select(entries)
