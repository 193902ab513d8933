"""Small corpora for tests. All texts, labels, vectors and URLs are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carecensus.llm.tokenizing import vocabulary_path

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

# Extra columns added to every table. Their names collide with columns that the operators use.
CONFLICTING_COLUMNS = (
    "id",
    "count",
    "kept",
    "score",
    "host",
    "words",
    "start",
    "source",
    "key",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "It's 9:30, we'll go!!  Don't   wait.\r\n\r\nNo\x0bmore\x0c\x00 \x1c \x7f \x7f \x7f",
    "naïve café ΟΔΟΣ İK \u212a 漢字かな 😀👍🏽 e\u0301\u00a0 x\u2003 \u3000 y\u0085 z\u2028 ",
    "a\nb\na\n\n\na \nb\n \n ",
    "<|endoftext|> and <|startoftext|>",
    "ab" * 3000,
    "again " * 400,
    "#$% <a|b> **bold** & more " * 20,
]


def generate_text(num_words: int, seed) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ver", "ion", "ré", "th"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions, seed=0) -> str:
    """Replace the words at the given positions with placeholders."""
    positions = set(positions)
    return " ".join(
        f"x{seed}y{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], size: int = 5) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(size))))


def jaccard(a: Counter, b: Counter) -> float:
    intersection_size = (a & b).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def make_documents_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def write_corpus(data_dir, **tables: list[tuple]) -> str:
    """Write a data directory with three Parquet files per table. Omitted tables are empty."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        rows = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in tables.get(name, [])
        ]
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema), path / f"{part}.parquet"
            )
    return str(data_dir)


def awkward_corpus() -> dict[str, list[tuple]]:
    """Return tables with nulls in every column, duplicate rows and IDs, and empty and long values."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, "long"),
        *(generate_text(70, seed) for seed in range(12)),
    ]
    texts += [
        texts[-1],
        f"{generate_text(60, 'own')}\n{texts[-2]}",
        "CC BY, cc-by. All Rights\nreserved",
    ]
    documents = [
        (7 * i - 20, text, ["en", None][i % 2]) for i, text in enumerate(texts)
    ]
    documents += [documents[13], (documents[14][0], generate_text(80, "same id"), "en")]
    documents += [
        (None, generate_text(90, "no id"), "en"),
        (None, None, None),
        (2**62, "far", "en"),
    ]

    labels = [
        (doc_id, int(i >= len(EDGE_CASE_TEXTS)))
        for i, (doc_id, _, _) in enumerate(documents)
    ]
    labels += [
        (documents[15][0], 0),
        (documents[16][0], None),
        (documents[17][0], 5),
        (10**6, 1),
    ]

    similar_vectors = [
        [1.0, 0.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.1, 0.0],
        [1e38, 1e36, 0.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    vectors = [
        *similar_vectors,
        *invalid_vectors,
        *invalid_vectors,
        [1.0, 0.0],
        [0.0, 1.0, 0.0],
    ]
    embeddings = [(i, vector, 1) for i, vector in enumerate(vectors)]
    embeddings += [embeddings[2], (None, similar_vectors[0], 1), (None, None, None)]
    embeddings += [
        (50, similar_vectors[0], 2),
        (51, similar_vectors[0], None),
        (52, similar_vectors[0], None),
    ]

    urls = [
        *(None, "", "example.net/en/", "://", "http://", "http://net", "http://net/"),
        *(
            "HTTP://A.Example.NET/en/x",
            "http://example.net/EN/",
            "http://example.net/en",
        ),
        *(
            "http://badexample.net/en/",
            "http://example.net?x=/en/",
            "http://example.net:80/en/",
        ),
        *(
            "a://b://example.com/de/",
            "http://x.example.com/de/1#a?b",
            "http://Écrit.org/fr/\n",
        ),
        *("http://casino.org/fr/", "http://my-casino7.org/en/", "http://roads.org/"),
        "http://" + "a." * 50_000 + "example.com/de/" + "x/" * 50_000,
    ]
    pages = [*enumerate(urls), (7, urls[7]), (None, urls[6])]
    return {
        "documents": documents,
        "labels": labels,
        "embeddings": embeddings,
        "pages": pages,
    }
