"""Label imputation by majority vote among rows that share a grouping key, such as an address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import lookup_join
from carecensus.functions.addresses import address, is_domestic
from carecensus.functions.text import ascii_letters, digest, null_if_empty
from carecensus.operators.quality import with_listed_state
from carecensus.operators.taxonomy import build_classification_lookup
from carecensus.sources.workspace import materialize

# Grouping keys for state imputation, from the most specific to the global fallback.
_STATE_CONTEXTS = (["city", "zip5"], ["zip5"], ["town", "zip3"], ["zip3"], ["town"], [])


def with_vote_result(
    df: DataFrame, votes: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the vote result for each row's group, or null if the group has no votes.

    ``votes`` must contain ``group_cols``, a ``label`` and a ``votes`` count. The result is a struct
    of the total ``voters`` and the top two ``leaders`` as ``(against, label)``. ``against`` is the
    negated vote count, so an ascending sort orders by most votes, then lowest label.
    Votes are pre-aggregated, so only one entry per label is collected regardless of group size.
    """
    sort_key = F.struct((-F.col("votes")).alias("against"), "label")
    vote_result = F.struct(
        F.sum("votes").alias("voters"),
        F.slice(F.sort_array(F.collect_list(sort_key)), 1, 2).alias("leaders"),
    )
    group_results = (
        votes.where(F.col("label").isNotNull())
        .groupBy(*group_cols, "label")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*group_cols)
        .agg(vote_result.alias(output_col))
    )
    if not group_cols:
        return df.withColumn(output_col, group_results.scalar())
    return lookup_join(df, group_results, group_cols, "left")


def top_label(vote_result: Column) -> Column:
    return F.get(vote_result["leaders"], 0)["label"]


def leave_one_out_vote(vote_result: Column, own_label: Column) -> Column:
    """Return ``(confidence, label)`` excluding the row's own vote, or null if no votes remain.

    Removing one vote can only promote the runner-up, so the top two labels give an exact result.
    """
    first, second = (F.get(vote_result["leaders"], index) for index in (0, 1))
    negated_votes = first["against"] + first["label"].eqNullSafe(own_label).cast("int")
    best = F.least(
        F.struct(negated_votes.alias("against"), first["label"].alias("label")), second
    )
    other_votes = vote_result["voters"] - own_label.isNotNull().cast("int")
    confidence = (-best["against"] / (other_votes + 1)).alias("confidence")
    return F.when(other_votes > 0, F.struct(confidence, best["label"].alias("label")))


def impute_states(providers: DataFrame, state_names: DataFrame) -> DataFrame:
    """Return ``predicted_state`` for domestic providers without a valid state code.

    Uses the most common state among providers with the same city and ZIP code, falling back to
    progressively broader groups.
    """
    with_location = providers.where(
        is_domestic() & F.coalesce("city", "postal_code").isNotNull()
    )
    zip5 = F.substring("postal_code", 1, 5)
    locations = with_listed_state(with_location, state_names).withColumn("zip5", zip5)
    fallback_keys = {
        "zip3": F.substring("zip5", 1, 3),
        "town": null_if_empty(ascii_letters(F.col("city"))),
    }
    votes = materialize(
        locations.groupBy("city", "zip5", F.col("listed_state").alias("label"))
        .agg(F.count("*").alias("votes"))
        .withColumns(fallback_keys)
    )
    to_impute = locations.where(F.col("listed_state").isNull()).withColumns(
        fallback_keys
    )
    result_cols = [f"poll_{index}" for index in range(len(_STATE_CONTEXTS))]
    for group_cols, result_col in zip(_STATE_CONTEXTS, result_cols):
        to_impute = with_vote_result(to_impute, votes, group_cols, result_col)
    predicted = F.coalesce(
        *(top_label(F.col(result_col)) for result_col in result_cols)
    )
    return to_impute.select("npi", "state", predicted.alias("predicted_state"))


def predict_classifications(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the known and predicted first-code classification for providers with an address.

    Takes one vote by address and one by credential, and uses the result with higher confidence.
    A provider's own vote is always excluded, so labeled rows can be evaluated without leakage.
    """
    lookup = build_classification_lookup(taxonomy).select("code", "classification")
    credential = F.struct(
        "entity_type", ascii_letters(F.col("credential")).alias("letters")
    )
    with_address = providers.where(F.col("address_line1").isNotNull())
    features = materialize(
        lookup_join(
            with_address, lookup.toDF("code_1", "label"), ["code_1"], "left"
        ).select(
            "npi",
            "label",
            digest(address()).alias("practice"),
            credential.alias("credential"),
        )
    )
    votes = features.withColumn("votes", F.lit(1))
    groupings = {"colleagues": ["practice"], "peers": ["credential"], "everyone": []}
    for result_col, group_cols in groupings.items():
        features = with_vote_result(features, votes, group_cols, result_col)
    own_label = F.col("label")
    address_vote, credential_vote, global_vote = (
        leave_one_out_vote(F.col(name), own_label) for name in groupings
    )
    predicted = F.coalesce(F.greatest(address_vote, credential_vote), global_vote)[
        "label"
    ]
    return features.select(
        "npi",
        own_label.alias("known_classification"),
        predicted.alias("predicted_classification"),
    )
