"""Mines hard negatives: vectors close to an anchor that belong to another class.

An anchor's positives are the vectors of its own class with the highest inner
products. For each positive, the hard negatives are the best vectors of other
classes whose score lies within a band below the positive's.

Scores are exact integers. The components of several candidates are shifted to
be non-negative and packed into separate fields of one wide integer, so a single
multiplication by an anchor's component serves all of them, and their scores
are read from the fields of the sum.

Vectors are dealt into blocks. Each pair of an anchor block and a candidate
block is scored by one task, which returns only the best few of the block, so
memory is bounded however many vectors or equal ones there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
BAND = (30, 90)
# Components are multiplied by this and rounded down.
SCALE = 256

# Vector components in one block of candidates and of anchors at most, and scores held at a time.
_CANDIDATE_VALUES = 1 << 22
_ANCHOR_VALUES = 1 << 20
_SCORES = 1 << 21
# A double holds integers of so many bits exactly.
_EXACT_BITS = 53
# Smaller tables are cut into blocks of so many candidates, so that several tasks share them.
_FEW_CANDIDATES = 2_048
_LONG = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate, both given as rows of integral doubles.

    Fields are as wide as the largest possible sum. As many as a double holds
    exactly are packed into it, which lets numpy's fast matrix product multiply.
    Wider sums use Python's unbounded integers. Products beyond 64 bits are held
    at the largest or smallest 64-bit integer.
    """
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    width = anchors.shape[1]
    low_a, low_c = int(anchors.min()), int(candidates.min())
    top = (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c) * width
    bits = max(top.bit_length(), 1)
    exact = bits <= _EXACT_BITS
    if not exact:
        anchors, candidates = (np.array([[int(x) for x in row] for row in m], object) for m in (anchors, candidates))
    fields = max(_EXACT_BITS // bits, 1)
    sums_a, sums_c = anchors.sum(axis=1), candidates.sum(axis=1)
    shifted = np.full((-(-len(candidates) // fields) * fields, width), 0, candidates.dtype)
    shifted[: len(candidates)] = candidates - low_c
    packed = sum(shifted[k::fields] * 2 ** (bits * k) for k in range(fields))
    products = (anchors - low_a) @ packed.T
    if exact:
        products, sums_a, sums_c = (x.astype(np.int64) for x in (products, sums_a, sums_c))
    unpacked = np.stack([products >> bits * k & (1 << bits) - 1 for k in range(fields)], axis=2)
    scores = unpacked.reshape(len(anchors), -1)[:, : len(candidates)]
    scores = scores + low_c * sums_a[:, None] + (low_a * sums_c - width * low_a * low_c)[None, :]
    return scores if exact else np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest allowed scores of each row; among equal ones the first columns."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, _LONG.min)
        allowed = allowed & (scores >= np.partition(held, -k, axis=1)[:, -k, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, ~scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    """The scaled vectors as rows; shorter ones end in zeros."""
    column = table["vector"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * SCALE)


def _distinct(table: pa.Table) -> pa.Table:
    """The rows in the order of their ids; of rows that share an id only the smallest."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        labels, vectors = table["label"].to_pylist(), table["vector"].to_pylist()
        order = np.array(sorted(order, key=lambda i: (ids[i], labels[i], vectors[i])))
        order = order[np.unique(ids[order], return_index=True)[1]]
    return table.take(pa.array(order))


def _same(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The labels of two tables as numbers, equal where the labels are."""
    both = pa.chunked_array([*left["label"].chunks, *right["label"].chunks], left["label"].type).combine_chunks()
    codes = both.dictionary_encode().indices.to_numpy()
    return codes[: len(left)], codes[len(left) :]


def _positives_udf(width: int, k: int) -> Callable:
    def positives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = _distinct(candidates)
        labels_a, labels_c = _same(anchors, candidates)
        ids_a, ids_c = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        vectors_a, vectors_c = _vectors(anchors, width), _vectors(candidates, width)
        found = [(np.zeros(0, np.int64),) * 3]
        for label in np.intersect1d(labels_a, labels_c):
            own, others = np.flatnonzero(labels_a == label), np.flatnonzero(labels_c == label)
            step = max(_SCORES // len(others), 1)
            for part in (own[i : i + step] for i in range(0, len(own), step)):
                scores = packed_products(vectors_a[part], vectors_c[others])
                rows, columns = _best(scores, ids_a[part][:, None] != ids_c[others][None, :], k)
                found.append((ids_a[part][rows], ids_c[others][columns], scores[rows, columns]))
        anchor, positive, score = (np.concatenate(column) for column in zip(*found))
        return pa.table({"anchor_id": anchor, "positive_id": positive, "positive_score": score})

    return positives


def _share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """percent hundredths of each score, rounded down or up, without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def _negatives_udf(width: int, k: int, band: tuple[int, int]) -> Callable:
    def negatives(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """Anchors have one row for each of their positives."""
        candidates = _distinct(candidates)
        labels_a, labels_c = _same(anchors, candidates)
        ids_a, ids_c = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        positive, positive_score = anchors["positive_id"].to_numpy(), anchors["positive_score"].to_numpy()
        first, which = np.unique(ids_a, return_index=True, return_inverse=True)[1:]
        vectors_a, vectors_c = _vectors(anchors.take(pa.array(first)), width), _vectors(candidates, width)
        low, high = _share(positive_score, band[0], True), _share(positive_score, band[1], False)
        found = [(np.zeros(0, np.int64),) * 5]
        step = max(_SCORES // max(len(ids_c), 1), 1)
        for start in range(0, len(first), step):
            scores = packed_products(vectors_a[start : start + step], vectors_c)
            pairs = np.flatnonzero((which >= start) & (which < start + step))
            for part in (pairs[i : i + step] for i in range(0, len(pairs), step)):
                own = scores[which[part] - start]
                within = (own >= low[part, None]) & (own <= high[part, None]) & (labels_a[part, None] != labels_c)
                rows, columns = _best(own, within, k)
                at = part[rows]
                found.append((ids_a[at], positive[at], positive_score[at], ids_c[columns], own[rows, columns]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*found))})

    return negatives


def _score_blocks(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], udf: Callable, schema: str) -> DataFrame:
    """Bring each anchor block together with each candidate block; rows are copied to the blocks they meet."""
    anchor_blocks, candidate_blocks = blocks
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", block(anchor_blocks).alias("a")).select("*", every(candidate_blocks).alias("c"))
    right = candidates.select("*", block(candidate_blocks).alias("c")).select("*", every(anchor_blocks).alias("a"))
    left, right = (side.toDF(*side.columns) for side in (left, right))  # both come from one table: tell them apart
    return left.groupBy("a", "c").cogroup(right.groupBy("a", "c")).applyInArrow(udf, schema)


def _first(df: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The k rows of each group with the highest score, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
) -> DataFrame:
    """One row per anchor, positive and hard negative, with their scores and the negative's rank from 1.

    is_anchor says which rows are anchors. Each gets its best positives, and each of those its
    best negatives with a score in the band; fewer if there are no more. Higher
    scores come first, then smaller ids. Ids are integers. Rows with a null id, label, vector or
    component, or a component that is not finite, take no part. Of rows that
    share an id, the one with the smallest label and vector counts. Vectors
    shorter than the longest end in zeros. Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.when(finite, F.col(vector_col)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).dropna(subset=["id", "label", "vector"])
    count, anchor_count, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = width or 0
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        math.ceil(max(anchor_count * width, 1) / _ANCHOR_VALUES),
        max(math.ceil(count * width / _CANDIDATE_VALUES), min(math.ceil(count / _FEW_CANDIDATES), tasks), 1),
    )
    candidates = rows.drop("anchor")
    anchors = rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    best = _score_blocks(
        anchors, candidates, blocks, _positives_udf(width, positives), "anchor_id long, positive_id long, positive_score long"
    )
    best = _first(best, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    with_positives = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id")
    found = _score_blocks(
        with_positives,
        candidates,
        blocks,
        _negatives_udf(width, negatives, band),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
