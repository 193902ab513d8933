"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the retained
documents with their input columns. The two quality stages train on the unfiltered labelled
documents in the data directory, since filtering would remove the negative examples.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.llm import quality_rules, recipe
from carecensus.llm.near_dedup import drop_near_duplicates
from carecensus.llm.runtime import store
from carecensus.llm.substring_dedup import drop_repeated_passages
from carecensus.sources.workspace import release, stores_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or their language's certified cutoffs."""
    return quality_rules.keep(docs, recipe.quality_cutoffs(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality."""
    return recipe.quality_classifier(spark, sf_dir).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences and return each segment with its token IDs."""
    return recipe.packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is written as Parquet to the shared directory, read back by the next
    stage, and deleted once that stage has finished.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = _run_stage(stage, spark, docs, sf_dir)
        release(previous)
    return docs


@stores_result
def _run_stage(stage, spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return store(stage(spark, docs, sf_dir))
