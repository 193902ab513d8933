from pyspark.sql import functions as F

import corpus_pipeline
from carecensus.llm import recipe
from carecensus.sources.workspace import materialize
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    write_corpus,
)
from tests.llm.test_packing import assert_valid_packing


def test_filter_stages_preserve_schema_and_final_packing_is_valid(spark, corpus_dir):
    docs_df = recipe.read_table(spark, corpus_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            filtered_df.drop("text", "n_chars")
            .exceptAll(docs_df.drop("text", "n_chars"))
            .isEmpty()
        )
        docs_df = filtered_df
    remaining_docs = docs_df.select("doc_id", "text").collect()
    assert_valid_packing(pack(spark, docs_df, corpus_dir).collect(), remaining_docs)


def test_invalid_utf8_bytes_become_replacement_characters(spark, empty_corpus_dir):
    # Deliberately corrupt input: the byte 0xFF is never valid in UTF-8.
    shared = generate_text(60, "shared")
    unique = generate_text(60, "own")
    corrupt_text = F.concat(F.lit(b"\xff").cast("string"), "text")
    docs_df = make_documents_df(spark, [f" {shared}", f"{unique} {shared}"])
    docs_df = docs_df.withColumns({"text": corrupt_text, "lang": F.lit("en")})
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, empty_corpus_dir))
    assert_valid_packing(
        docs_df.collect(), [(0, f"\ufffd {shared}"), (1, f"\ufffd{unique} ")]
    )


def test_every_stage_takes_effect_and_clean_documents_pass(spark, tmp_path):
    # Synthetic low-quality text: one kind the rules catch, and one only the classifier can learn.
    clean = [generate_text(80, n) for n in range(200)]
    symbol_noise = [generate_text(80, -n).replace(" ", "$$$ ") for n in range(1, 30)]
    digit_noise = [generate_text(80, -n).replace(" ", "42 ") for n in range(30, 60)]
    partial_duplicate = f"{generate_text(70, 'own')}\n{clean[3]}"
    texts = [
        *clean,
        *symbol_noise,
        *digit_noise,
        "too short",
        clean[1],
        replace_words(clean[2], [79]),
        partial_duplicate,
    ]
    labels = [
        (n, int(n < len(clean))) for n in range(len(clean + symbol_noise + digit_noise))
    ]
    documents = [(n, text, "en") for n, text in enumerate(texts)]

    chunks_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    expected = [*enumerate(clean), (len(texts) - 1, generate_text(70, "own") + "\n")]
    assert_valid_packing(chunks_df.collect(), expected)
