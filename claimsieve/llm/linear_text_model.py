"""Logistic regression on hashed word and character n-grams, for labelled documents.

Features of a text are the shares of its hashed word n-grams (one and two words)
and character n-grams (three bytes of UTF-8) in a fixed number of buckets. The
score is linear in them, so whole Arrow batches are scored by looking up one
weight per n-gram and summing by row. Training takes a bounded sample of
labelled rows; a held-out part of it calibrates the scores to probabilities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.textarrays import TextChunk, Words, find_words, ngram_hashes, row_sums, text_chunks, within_row

BUCKET_BITS = 11  # per family of n-grams
FAMILIES = 3
# Labelled rows used for training, at most about this many of each class.
MAX_TRAINING_ROWS_PER_CLASS = 1_500
# The evidence of a text with so many words counts half.
SHORT_TEXT_WORDS = 10
_WORD_AGAIN = np.uint64(0x5851F42D4C957F2D)


def _families(chunk: TextChunk, words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Per family: the bucket of each n-gram, the first n-gram of each row, and which n-grams count."""
    shift = np.uint64(64 - BUCKET_BITS)
    single = (words.hashes >> shift).astype(np.int32)
    pairs = ngram_hashes(words.hashes, 2)
    for distance in (1, 2, 3):  # a word that soon comes again is one common feature, whatever the word
        size = len(words.hashes) - distance
        if size > 0:
            again = words.hashes[:size] == words.hashes[distance:]
            pairs[:size][again] = _WORD_AGAIN
    pair_first = np.minimum(words.row_first, len(pairs))
    raw = chunk.data.astype(np.uint32)
    size = max(len(raw) - 2, 0)
    code = (raw[:size] << 16) | (raw[1 : size + 1] << 8) | raw[2 : size + 2]
    chars = ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    return [
        (single, words.row_first, None),
        ((pairs >> shift).astype(np.int32), pair_first, within_row(words.row_first, 2, len(pairs))),
        (chars, np.minimum(chunk.offsets, size), within_row(chunk.offsets, 3, size)),
    ]


def linear_scores(chunk: TextChunk, words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of weight times n-gram share, for each row of the chunk."""
    total = np.zeros(chunk.rows)
    for family, (buckets, first, keep) in enumerate(_families(chunk, words)):
        values = weights[family][buckets]
        counts = np.diff(first)
        if keep is not None:
            values = values * keep
            counts = row_sums(keep, first)
        total += row_sums(values, first) / np.maximum(counts, 1)
    return total


def feature_rows(chunk: TextChunk, words: Words) -> np.ndarray:
    """The n-gram shares of each row as a dense matrix."""
    out = np.zeros((chunk.rows, FAMILIES, 1 << BUCKET_BITS), np.float32)
    for family, (buckets, first, keep) in enumerate(_families(chunk, words)):
        for row in range(chunk.rows):
            part = buckets[first[row] : first[row + 1]]
            if keep is not None:
                part = part[keep[first[row] : first[row + 1]]]
            if len(part):
                out[row, family] = np.bincount(part, minlength=1 << BUCKET_BITS) / len(part)
    return out.reshape(chunk.rows, -1)


@dataclass(frozen=True)
class LinearTextModel:
    """Weights per family and bucket, and the calibration of the linear score.

    sample_log_odds is the share of ones in the calibration rows, as log-odds.
    evidence() takes it out again, so what the text says can be combined with
    any other prior.
    """

    weights: np.ndarray
    slope: float
    offset: float
    sample_log_odds: float

    def evidence(self, chunk: TextChunk, words: Words) -> np.ndarray:
        """The log-odds that a text adds to the prior, drawn towards 0 for very short texts."""
        full = self.slope * linear_scores(chunk, words, self.weights) + self.offset - self.sample_log_odds
        count = words.counts()
        return full * count / (count + SHORT_TEXT_WORDS)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int) -> tuple[np.ndarray, float]:
    """Ridge logistic regression with both classes weighted alike, by accelerated gradient steps."""
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    row_weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / max(len(y), 1)
    vector = np.ones(x.shape[1], np.float32)  # power iteration: the largest curvature sets the step
    for _ in range(12):
        vector = x.T @ (row_weight * (x @ vector))
        curvature = float(np.linalg.norm(vector))
        vector /= max(curvature, 1e-12)
    step = 1.0 / (0.25 * (1.1 * curvature + 1.0) + ridge)
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_bias = weights, bias
    for k in range(rounds):
        error = row_weight * (1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y).astype(np.float32)
        new, new_bias = ahead - step * (x.T @ error + ridge * ahead), ahead_bias - step * float(error.sum())
        momentum = k / (k + 3)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def _calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt scaling: slope and offset of the log-odds, with targets pulled in from 0 and 1."""
    positives, negatives = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * scores + offset, -30, 30)))
        w, error = np.maximum(p * (1 - p), 1e-9), p - target
        gradient = np.array([(error * scores).sum(), error.sum()])
        hessian = np.array([[(w * scores**2).sum(), (w * scores).sum()], [(w * scores).sum(), w.sum()]])
        change = np.linalg.solve(hessian + 1e-6 * np.eye(2), gradient)
        slope, offset = slope - float(np.clip(change[0], -2, 2)), offset - float(np.clip(change[1], -2, 2))
    return max(slope, 1e-3), offset


def fit(x: np.ndarray, y: np.ndarray, held_out: np.ndarray, ridge: float = 1e-2, rounds: int = 200) -> LinearTextModel:
    """Fit on the rows not held out and calibrate on the others.

    With one class only, or no rows, no text gives any evidence.
    """
    return _fit_parts(x[~held_out], y[~held_out], x[held_out], y[held_out], ridge, rounds)


def _fit_parts(
    x: np.ndarray, y: np.ndarray, x_held: np.ndarray, y_held: np.ndarray, ridge: float = 1e-2, rounds: int = 200
) -> LinearTextModel:
    """fit() with the held-out rows apart. Scales x and x_held in place, since a copy would double the memory."""
    y, y_held = y.astype(np.float32), y_held.astype(np.float32)
    ones, rows = y.sum() + y_held.sum(), len(y) + len(y_held)
    if min(ones, rows - ones) < 2 or not len(y) or not len(y_held) or len(set(y)) < 2:
        return LinearTextModel(np.zeros((FAMILIES, 1 << BUCKET_BITS)), 1.0, 0.0, 0.0)
    # Rare buckets have small shares: scale each to a common size before the ridge penalty.
    parts = np.array_split(np.arange(x.shape[1]), 4 * FAMILIES)
    squares = np.concatenate([(x[:, part[0] : part[-1] + 1] ** 2).mean(axis=0) for part in parts if len(part)])
    scale = 1 / np.sqrt(squares + 1e-6)
    scale /= np.sqrt(x.shape[1] / FAMILIES) / 8
    x *= scale
    x_held *= scale
    weights, bias = _fit_logistic(x, y, ridge, rounds)
    slope, offset = _calibrate(x_held @ weights + bias, y_held)
    ones = (float(y_held.sum()) + 1) / (len(y_held) + 2)
    return LinearTextModel(
        (weights * scale).reshape(FAMILIES, -1).astype(np.float64),
        slope,
        offset + slope * bias,
        float(np.log(ones / (1 - ones))),
    )


def _sample_features(batches):
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            rows = feature_rows(chunk, find_words(chunk)).astype(np.float16)
            label = batch["_label"].slice(chunk.first_row, chunk.rows)
            yield pa.RecordBatch.from_arrays(
                # Most shares are 0, so packed rows are far smaller.
                [label, pa.array([zlib.compress(row.tobytes(), 1) for row in rows], pa.binary())],
                names=["label", "features"],
            )


def _unpacked(features: pa.ChunkedArray) -> np.ndarray:
    """The feature rows as one matrix, filled row by row so that no second copy is held."""
    out = np.empty((len(features), FAMILIES << BUCKET_BITS), np.float32)
    for i, row in enumerate(features):
        out[i] = np.frombuffer(zlib.decompress(row.as_py()), np.float16)
    return out


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows_per_class: int = MAX_TRAINING_ROWS_PER_CLASS,
) -> LinearTextModel:
    """Train on labelled documents: those of each class with the smallest hashed ids, up to a bound.

    The bound also limits what reaches Spark's driver: one feature row per
    sampled document, whatever the length of its text. Labels that are null or
    have no document are passed over.
    """
    chosen = None
    for value in (0, 1):
        part = (
            labels.filter((F.col(label_col) == value) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("_id"), F.lit(value).alias("_label"))
            .orderBy(F.xxhash64(F.lit("training"), F.col("_id")), "_id")
            .limit(max_rows_per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "_id")  # at most two classes of max_rows_per_class ids
        .orderBy(F.xxhash64(F.lit("order"), F.col("_id")), "_id")
        .select("text", "_label")
        .mapInArrow(_sample_features, "label int, features binary")
        .toArrow()
    )
    held_out = np.arange(len(rows)) % 4 == 3
    part, held = rows.filter(pa.array(~held_out)), rows.filter(pa.array(held_out))
    return _fit_parts(
        _unpacked(part["features"]), part["label"].to_numpy(), _unpacked(held["features"]), held["label"].to_numpy()
    )
