"""Finds benchmark passages in training texts, also where some words were replaced.

Words are compared without case or punctuation. Two fixed masks pick six words
each out of eight or nine neighbours and ignore the rest. The masked words of
texts and benchmark items are hashed and joined, and each pair of a text and an
item that share a hash is compared word by word around every place where they
agree. A passage counts as leaked when some run of 13 words agrees in at least
11. The masks miss no such run: whichever two words of 13 are replaced, one of
the masks fits between them. Items of under 13 words leak only as a whole: all
their words must stand in the text in the same order.

Of the texts' hashes only those that some item may share are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from claimsieve.llm.marks import BITS, collect_marks, is_marked
from claimsieve.llm.stored import store
from claimsieve.llm.textarrays import (
    LOWER_ALPHANUMERIC,
    TextChunk,
    Words,
    find_words,
    lower_ascii,
    mix,
    text_chunks,
)

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
WINDOW_WORDS = 13
EQUAL_WORDS = 11

# Texts that share a hash are dealt to so many tasks.
_SALTS = 16
# Words compared at a time.
_COMPARED = 1 << 22
_OVERLAP = ("start", "item_start", "words", "equal_words")


def _words(chunk: TextChunk) -> Words:
    return find_words(TextChunk(chunk.first_row, lower_ascii(chunk.data), chunk.offsets), LOWER_ALPHANUMERIC)


def _masks(item_words: int) -> list[tuple[int, tuple[int, ...]]]:
    """The masks for an item of so many words, each with a salt: a short item has one that takes all its words."""
    if item_words < WINDOW_WORDS:
        return [(len(MASKS) + item_words, tuple(range(item_words)))]
    return list(enumerate(MASKS))


def _masked(hashes: np.ndarray, mask: tuple[int, ...], salt: int) -> np.ndarray:
    size = max(len(hashes) - mask[-1], 0)
    total = np.full(size, salt + 1, np.uint64)
    for offset in mask:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[offset : offset + size]
    return mix(total)


def _hash_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)))


@arrow_udf(T.StructType().add("words", T.IntegerType()).add("hashes", T.ArrayType(T.LongType())))
def _item_hashes(text: pa.Array) -> pa.Array:
    """The number of words of each benchmark item, and its distinct masked hashes."""
    sizes, hashes = [], []
    for chunk in text_chunks(text):
        words = _words(chunk)
        for first, last in zip(words.row_first[:-1], words.row_first[1:]):
            own = words.hashes[first:last]
            sizes.append(len(own))
            masked = [_masked(own, mask, salt) for salt, mask in _masks(len(own))] if len(own) else []
            hashes.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *masked])))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), _hash_lists(hashes)], ["words", "hashes"])


def _text_hashes(text: Column, masks: list[tuple[int, tuple[int, ...]]], bits: np.ndarray) -> Column:
    """The distinct masked hashes of each text that a benchmark item may share."""

    @arrow_udf("array<long>")
    def hashes(column: pa.Array) -> pa.Array:
        rows = []
        for chunk in text_chunks(column):
            words = _words(chunk)
            found, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for salt, mask in masks:
                masked = _masked(words.hashes, mask, salt)
                place = np.flatnonzero(is_marked(bits, masked >> np.uint64(64 - BITS)))
                row = np.searchsorted(words.row_first, place, "right") - 1
                inside = place + mask[-1] < words.row_first[row + 1]
                found.append(masked[place[inside]])
                at.append(row[inside])
            found, at = np.concatenate(found), np.concatenate(at)
            order = np.lexsort((found, at))
            found, at = found[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = (found[1:] != found[:-1]) | (at[1:] != at[:-1])
            rows += np.split(found[new], np.searchsorted(at[new], np.arange(1, chunk.rows)))
        return _hash_lists(rows)

    return hashes(text)


def _shared_starts(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Where the item would start in the text, by each place where masked words of both agree."""
    possible = np.zeros(len(text) + len(item), bool)
    for salt, mask in _masks(len(item)):
        ours, theirs = _masked(text, mask, salt), _masked(item, mask, salt)
        keys, key_of_place = np.unique(theirs, return_inverse=True)
        at = np.flatnonzero(np.isin(ours, keys))
        key = np.searchsorted(keys, ours[at])
        at = at[np.argsort(key, kind="stable")]
        border = np.concatenate([[0], np.cumsum(np.bincount(key, minlength=len(keys)))])
        for place, k in enumerate(key_of_place):
            possible[at[border[k] : border[k + 1]] - place + len(item)] = True
    return np.flatnonzero(possible) - len(item)


def find_overlap(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int, int] | None:
    """The leaked stretch with the most equal words, given the word hashes of a text and an item.

    Returns its first word in the text and in the item, its length and its equal words.
    """
    size = len(item)
    window, needed = (WINDOW_WORDS, EQUAL_WORDS) if size >= WINDOW_WORDS else (size, size)
    starts, best, most = _shared_starts(text, item), None, 0
    step = max(_COMPARED // size, 1)
    for part in (starts[k : k + step] for k in range(0, len(starts), step)):
        at = part[:, None] + np.arange(size)
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == item)
        total = np.zeros((len(part), size + 1), np.int32)
        np.cumsum(same, axis=1, out=total[:, 1:])
        close = (total[:, window:] - total[:, :-window] >= needed) & inside[:, : size - window + 1] & inside[:, window - 1 :]
        row = np.flatnonzero(close.any(axis=1))
        if not len(row):
            continue
        a = close[row].argmax(axis=1)
        b = size - close[row][:, ::-1].argmax(axis=1)
        equal = total[row, b] - total[row, a]
        k = int(equal.argmax())
        if equal[k] > most:
            most = int(equal[k])
            best = int(part[row[k]] + a[k]), int(a[k]), int(b[k] - a[k]), most
    return best


@arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in _OVERLAP]))
def _overlap(text: pa.Array, item: pa.Array) -> pa.Array:
    def word_hashes(column: pa.Array):
        for chunk in text_chunks(column):
            words = _words(chunk)
            yield from (words.hashes[a:b] for a, b in zip(words.row_first[:-1], words.row_first[1:]))

    found = [find_overlap(*pair) for pair in zip(word_hashes(text), word_hashes(item))]
    kind = pa.struct([(name, pa.int64()) for name in _OVERLAP])
    return pa.array([None if one is None else dict(zip(_OVERLAP, one)) for one in found], kind)


def _leaks(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """Overlaps of the table docs with columns row, id and text; row tells documents apart."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item")).distinct()
    items = items.withColumn("item_row", F.xxhash64("item_id", "item"))
    hashed = store(items.select("item_row", _item_hashes("item").alias("h")).select("item_row", "h.*"), "benchmark-hashes")
    keys = hashed.select("item_row", F.explode("hashes").alias("hash"))
    bits = collect_marks(keys.select(F.shiftrightunsigned("hash", 64 - BITS).alias("mark")))
    # One row for each length below 13 words, and one for all others.
    lengths = hashed.filter("words > 0").select(F.least("words", F.lit(WINDOW_WORDS)).alias("n")).distinct().collect()
    masks = sorted({mask for row in lengths for mask in _masks(row["n"])})
    hits = docs.select("row", F.explode(_text_hashes(F.col("text"), masks, bits)).alias("hash"))
    hits = hits.withColumn("salt", F.pmod("row", F.lit(_SALTS)))
    keys = keys.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))))
    pairs = store(hits.join(keys, ["hash", "salt"]).select("row", "item_row").distinct(), "benchmark-pairs")
    found = docs.join(pairs, "row").join(items, "item_row").withColumn("overlap", _overlap("text", "item"))
    return found.filter("overlap is not null").select("row", "id", "item_id", "overlap.*")


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains in part or whole.

    start and item_start are the first leaked word in the text and in the item,
    words the length of the leaked stretch and equal_words how many of its words
    agree. Words are runs of letters, digits and non-ASCII characters. Null and
    empty texts contain nothing; items without a word are not searched for.
    Items of under 13 words are found where all their words agree. An item that
    a text repeats is reported once, where most words agree. Ids can be of any
    type, null or repeated; benchmark rows that agree in id and text count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    return _leaks(rows, benchmark, item_col, item_text_col).select(F.col("id").alias(id_col), "item_id", *_OVERLAP)


def remove_leaked_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    row = F.xxhash64(F.col(text_col)).alias("row")
    texts = docs.select(row, F.lit(None).alias("id"), F.col(text_col).alias("text"))
    leaked = store(_leaks(texts, benchmark, item_col, item_text_col).select("row").distinct(), "leaked-documents")
    keyed = docs.select(row, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return keyed.join(leaked, "row", "left_anti").select("doc.*")
