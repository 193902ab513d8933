"""Word, symbol and repetition counts used by the text quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from carecensus.llm.arrays import (
    count_per_segment,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
)
from carecensus.llm.runtime import make_arrow_udf, iter_slices
from carecensus.llm.words import Bags, Words, hash_ranges

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_capitals": "letters A-Z",
    "n_letterless": "words of nothing but ASCII digits, marks and controls",
}

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3


def text_counts(spark: SparkSession, text: Column) -> Column:
    """Return a struct column of the :data:`COUNTS` metrics, all 0 for a null or empty text."""

    def count_batch(texts: pa.Array) -> pa.Array:
        slice_counts = [
            _compute_counts(Words.of(texts[rows])) for rows in iter_slices(texts)
        ]
        columns = np.hstack([np.empty((len(COUNTS), 0), np.int64), *slice_counts])
        return pa.StructArray.from_arrays(list(columns), list(COUNTS))

    fields = ", ".join(f"{name}: long" for name in COUNTS)
    return make_arrow_udf(spark, count_batch, f"struct<{fields}>")(text.cast("string"))


def _compute_counts(words: Words) -> np.ndarray:
    content = words.content

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.text_bounds)

    word_bytes = np.diff(offsets(words.stops - words.starts)[words.bounds])
    lowercased = content | 0x20
    is_letter = (content >= 0x80) | (
        (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    n_lines, n_distinct_lines = _lines(words)
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - count_per_text(content & 0xC0 == 0x80),
        "n_symbols": count_per_text(
            np.logical_or.reduce([content == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_per_segment(_in_repeated_window(words), words.bounds),
        "n_lines": n_lines,
        "n_capitals": count_per_text((content >= ord("A")) & (content <= ord("Z"))),
        "n_letterless": count_per_segment(
            ~np.logical_or.reduceat(is_letter, words.starts), words.bounds
        ),
    }
    return np.stack([counts[name] for name in COUNTS])


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    stops = np.flatnonzero(words.content == ord("\n"))
    starts = np.r_[0, stops + 1]
    has_words = np.diff(np.searchsorted(words.starts, starts)) > 0
    starts = starts[:-1][has_words]
    stops = stops[has_words]
    bounds = np.searchsorted(starts, words.text_bounds)
    distinct_lines = Bags.of(hash_ranges(words.content, starts, stops), bounds)
    return np.diff(bounds), np.diff(distinct_lines.bounds)


def _in_repeated_window(words: Words) -> np.ndarray:
    shingles, bounds = words.shingles(_WINDOW_WORDS)
    keys = mix64(shingles, segment_ids(bounds))
    order = np.argsort(keys)
    dup_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    dup_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[
        order[np.r_[dup_indices, dup_indices + 1]]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_WINDOW_WORDS):
        is_repeated[dup_starts + offset] = True
    return is_repeated
