"""Jobs that run the corpus operators on a data directory: ``python -m carecensus.llm JOB``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.llm import byte_pair, quality_rules
from carecensus.llm.embedding_dedup import embedding_components
from carecensus.llm.license_scan import scan_licenses
from carecensus.llm.near_dedup import near_duplicate_classes
from carecensus.llm.recipe import (
    END_ID,
    URL_RULES,
    is_held_out,
    packed_pieces,
    quality_classifier,
    quality_cutoffs,
    read_table,
)
from carecensus.llm.substring_dedup import cut_repeated_passages
from carecensus.llm.token_store import TokenStore
from carecensus.llm.tokenizing import vocabulary_path
from carecensus.llm.url_filter import find_abusive_hosts, apply_url_rules
from carecensus.sources.workspace import new_output_dir


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93; mark one per cluster as kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_removed_words", "removed_spans", "source_ids", "text"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at five-word shingle similarity >= 0.8; mark one per cluster as kept."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE; return digests of both results."""
    ranks_path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_pair.encode(
        read_table(spark, data_dir, "documents"), ranks_path, decode_again=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def retrieval_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 2048-token sequences; return the position of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a random-access store; read them back and checksum each document."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    token_store = TokenStore(spark, output_dir or new_output_dir(spark, "token_store"))
    token_store.write(
        read_table(spark, data_dir, "documents"), tokenizer_path, end_id=END_ID
    )
    return token_store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from labelled neighbours, holding out a third of the documents."""
    scored = quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, using the cutoffs certified for its language."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(
        docs, quality_cutoffs(spark, data_dir)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to abusive host detection."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(pages, spark.sql(URL_RULES), find_abusive_hosts(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
