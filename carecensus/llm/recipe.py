"""Settings and fitted filters shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.llm import quality_rules
from carecensus.llm.neighbour_classifier import NeighbourClassifier
from carecensus.llm.retrieval_packing import pack_by_retrieval
from carecensus.llm.tokenizing import vocabulary_path
from carecensus.sources.tables import table_path

# End-of-document token id in packed and stored token streams.
END_ID = 1

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without a fixed schema, preserving any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate per-language quality rule cutoffs on the labelled rows in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.calibrate(docs, _quality_labels(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> NeighbourClassifier:
    """Fit the quality classifier on the labelled rows in ``data_dir``, excluding the holdout."""
    labels = _quality_labels(spark, data_dir).where(~is_held_out())
    return NeighbourClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    tokenizer_path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_by_retrieval(docs, tokenizer_path, end_id=END_ID).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
