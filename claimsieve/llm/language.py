"""Language identification with a string kernel.

Two texts are as alike as the sets of short byte sequences (one to three bytes
of UTF-8) they contain: the size of the intersection over the geometric mean of
both sizes. A sample of landmark texts spans the kernel's feature space
(Nyström method), and ridge regression in it separates each language from the
rest. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from claimsieve.llm.textarrays import TextChunk, lower_ascii, text_chunks, within_row

BUCKETS = 1 << 13
LENGTHS = (1, 2, 3)
# Expected number of training texts and of landmarks among them, per language.
TRAINING_TEXTS = 300
LANDMARKS = 32
UNDETERMINED = "und"

_ROWS_AT_ONCE = 128


def presence(chunk: TextChunk) -> np.ndarray:
    """A row per text with a one for each bucket of byte sequences that it contains."""
    data = lower_ascii(chunk.data).astype(np.uint32)
    rows = np.repeat(np.arange(chunk.rows, dtype=np.int32) * BUCKETS, np.diff(chunk.offsets))
    found = np.zeros(chunk.rows * BUCKETS, bool)
    for length in LENGTHS:
        size = max(len(data) - length + 1, 0)
        code = np.full(size, length, np.uint32)
        for k in range(length):
            code = (code << 8) | data[k : k + size]
        buckets = ((code * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int32)
        keep = within_row(chunk.offsets, length, size)
        found[(rows[:size] + buckets)[keep]] = True
    return found.reshape(chunk.rows, BUCKETS)


def _pieces(text: pa.Array):
    """Chunks of few enough texts for a dense presence matrix."""
    for start in range(0, len(text), _ROWS_AT_ONCE):
        yield from text_chunks(text.slice(start, _ROWS_AT_ONCE))


@arrow_udf(BinaryType())
def _packed_presence(text: pa.Array) -> pa.Array:
    rows = [row.tobytes() for chunk in _pieces(text) for row in np.packbits(presence(chunk), axis=1)]
    return pa.array(rows, pa.binary())


def _unit(found: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that products of two rows are kernel values."""
    found = found.astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts and, per language, the weight of the likeness to each of them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, chunk: TextChunk) -> np.ndarray:
        """About 1 for the language of a text and about -1 for the others."""
        return (_unit(presence(chunk)) @ self.landmarks.T) @ self.weights


def fit(found: np.ndarray, languages: np.ndarray, ridge: float = 1e-3) -> LanguageModel:
    """Fit on presence rows and their languages; the first rows of each language are its landmarks."""
    names = sorted(set(languages))
    x = _unit(found)
    landmarks = np.concatenate([x[np.flatnonzero(languages == name)[:LANDMARKS]] for name in names])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    useful = values > 1e-6 * values.max()
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    mapped = (x @ landmarks.T).astype(np.float64) @ whiten
    target = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = 1 / np.array([np.sum(languages == name) for name in languages])[:, None]
    inner = mapped.T @ (mapped * weight) + ridge * np.eye(mapped.shape[1])
    solved = np.linalg.solve(inner, mapped.T @ (target * weight))
    return LanguageModel(names, landmarks, (whiten @ solved).astype(np.float32))


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TRAINING_TEXTS,
) -> LanguageModel | None:
    """Train on a hashed sample of labelled texts, about texts_per_language of each language.

    The sample bounds what reaches Spark's driver: one kilobyte per text. Rows
    without a letter or a language are passed over. Returns None if none is left.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = (
        rows.filter(draw < 1)
        .join(F.broadcast(counts), "lang")  # one row per language
        .filter(draw * F.col("n") < texts_per_language)
        .select("lang", draw.alias("draw"), _packed_presence("text").alias("found"))
        .orderBy("draw", "found")
        .toArrow()
    )
    if not len(sample):
        return None
    packed = np.frombuffer(b"".join(sample["found"].to_pylist()), np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(packed, axis=1), np.array(sample["lang"].to_pylist(), object))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score to each document.

    lang_pred is one of the model's languages, or ``und`` with score 0 when the
    text is null or has no letter, or when there is no model. score is the
    winning regression value brought to 0 to 1. Ties go to the language that
    sorts first. Columns of the added names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @arrow_udf("lang string, score double")
    def identify(text: pa.Array) -> pa.Array:
        scores = np.concatenate([model.scores(chunk) for chunk in _pieces(text)] or [np.zeros((0, 1))])
        names = pa.array(model.languages, pa.string()).take(pa.array(scores.argmax(axis=1)))
        best = np.clip((scores.max(axis=1, initial=-1) + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([names, pa.array(best, pa.float64())], ["lang", "score"])

    known = _has_letter(F.col(text_col))
    return (
        docs.withColumn("_identified", identify(text_col))
        .withColumns(
            {
                "lang_pred": F.when(known, F.col("_identified.lang")).otherwise(UNDETERMINED),
                "score": F.when(known, F.col("_identified.score")).otherwise(0.0),
            }
        )
        .drop("_identified")
    )
