"""Quality rules for whole texts: counts with fixed limits, then a trained n-gram classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimsieve.llm.linear_text_model import LinearTextModel
from claimsieve.llm.textarrays import (
    BLANK_SEPARATED,
    TextChunk,
    Words,
    byte_class,
    find_words,
    mix,
    ngram_hashes,
    row_sums,
    text_chunks,
    within_row,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Documents stay at this calibrated probability of good quality or above.
MIN_PROBABILITY = 0.2

_LINES = byte_class([(0x0A, 0x0A)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTE_OF_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_ROW_SALT = np.uint64(0xA24BAED4963EE407)


def _per_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The hashes made different from row to row."""
    return mix(hashes + rows.astype(np.uint64) * _ROW_SALT)


def count_duplicate_lines(chunk: TextChunk) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, per row."""
    lines = find_words(chunk, _LINES)
    filled = np.concatenate([[0], np.cumsum(BLANK_SEPARATED[chunk.data])])
    with_word = filled[lines.ends] > filled[lines.starts]
    rows = lines.row_of_word()[with_word]
    _, first = np.unique(_per_row(lines.hashes[with_word], rows), return_index=True)
    return np.bincount(rows, minlength=chunk.rows) - np.bincount(rows[first], minlength=chunk.rows)


def count_repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Words inside n-word windows that occur twice or more in the same text, per row."""
    windows = ngram_hashes(words.hashes, n)
    inside = np.flatnonzero(within_row(words.row_first, n, len(windows)))
    keys = _per_row(windows[inside], words.row_of_word()[inside])
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.hashes), bool)
    repeated = inside[times[which] > 1]
    for k in range(n):
        covered[repeated + k] = True
    return row_sums(covered, words.row_first)


def _measure(chunk: TextChunk, model: LinearTextModel) -> list[np.ndarray]:
    words = find_words(chunk)
    characters = BLANK_SEPARATED[chunk.data] & _FIRST_BYTE_OF_CHARACTER[chunk.data]
    return [
        words.counts(),
        row_sums(characters, chunk.offsets),
        row_sums(_SYMBOLS[chunk.data], chunk.offsets),
        count_duplicate_lines(chunk),
        count_repeated_words(words),
        model.evidence(chunk, words),
    ]


def apply_quality_rules(
    docs: DataFrame,
    model: LinearTextModel,
    prior_log_odds: float = 0.0,
    text_col: str = "text",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add the rule counts, the classifier's probability and the verdict to each document.

    Words are runs of characters other than ASCII white space. Added columns:
    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines, n_repeat_words, base_failed (under 50 words, or more than half
    of them in repeated three-word windows), probability and kept. A null text
    counts as an empty one: all counts are 0 and it fails. Columns of the same
    names are replaced.
    """

    @arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, evidence double"
    )
    def measure(text: pa.Array) -> pa.Array:
        parts = [_measure(chunk, model) for chunk in text_chunks(text)]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "evidence"]
        columns = [np.concatenate([part[k] for part in parts] or [np.zeros(0)]) for k in range(len(names))]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.array(column.astype(kind.to_pandas_dtype()), kind) for column, kind in zip(columns, kinds)], names
        )

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = docs.withColumn("_measured", measure(F.col(text_col)))
    out = measured.withColumns({name: F.col(f"_measured.{name}") for name in counts})
    out = out.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "probability": probability(F.col("_measured.evidence") + F.lit(float(prior_log_odds))),
        }
    )
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)).drop("_measured")


def probability(log_odds: Column) -> Column:
    """The probability that belongs to log-odds."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
