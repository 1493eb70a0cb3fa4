"""Audits how far the sources of a language differ in the words they use.

First the terms that enough documents of a language hold are found by iceberg
prefix refinement: the documents of every short byte prefix are counted,
prefixes in too few documents are dropped, and the rest are extended, level by
level, until whole terms remain. Rare terms, by far the most, are so given up
before they are ever counted or shuffled as a whole. What is left is counted
per source, and the smoothed shares of all kept terms are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.marks import MARKS, collect_marks, is_marked
from claimsieve.llm.stored import store
from claimsieve.llm.textarrays import TextChunk, byte_class, find_words, lower_ascii, mix, text_chunks

# Terms are runs of ASCII letters and non-ASCII characters.
LETTERS = byte_class([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are whole numbers of this part.
SHARE_UNIT = 1_000_000_000

# Bytes of the prefixes of each level before whole terms. The kept ones are handed to the next level
# as marks, so a prefix that shares its mark with a kept one is only dropped a level later.
PREFIX_BYTES = (3, 6)

# Sources compared in one task, and values of its arrays held at a time.
_SOURCES = 256
_VALUES = 1 << 20
_COUNTS_PER_BLOCK = 1 << 16


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given byte ranges as an array of binary values."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _marks_of(lang: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The mark of each byte range together with the hash of its language."""
    total = mix(lang + (ends - starts).astype(np.uint64))
    for k in range(int((ends - starts).max(initial=0))):
        inside = starts + k < ends
        total = np.where(inside, mix(total + data[np.where(inside, starts + k, 0)]), total)
    return (total % np.uint64(MARKS)).astype(np.int64)


@dataclass(frozen=True)
class _KeptPrefixes:
    """The marks of the prefixes of a level that enough documents hold."""

    size: int
    bits: np.ndarray

    def hold(self, lang: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether the term in each byte range starts with a kept prefix of its language."""
        return is_marked(self.bits, _marks_of(lang, data, starts, np.minimum(ends, starts + self.size)))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the values by their numbers."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _count_batch(batch: pa.RecordBatch, by: Sequence[str], size: int | None, kept: _KeptPrefixes | None) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each prefix, or of each whole term without a size, in each group of rows."""
    lang, langs = _codes(batch["lang"])
    lang_hash = np.array([zlib.crc32(name.encode()) for name in langs.to_pylist()], np.uint64)
    group = np.zeros(len(batch), np.int64)
    for name in by:
        code, values = _codes(batch[name])
        group = group * len(values) + code
    _, row_of_group, group = np.unique(group, return_index=True, return_inverse=True)
    for chunk in text_chunks(batch["text"]):
        data = lower_ascii(chunk.data)
        words = find_words(TextChunk(chunk.first_row, data, chunk.offsets), LETTERS)
        starts, ends = words.starts, words.ends if size is None else np.minimum(words.ends, words.starts + size)
        term, _ = _codes(_cut_out(data, starts, ends))
        n_terms = int(term.max(initial=0)) + 1
        in_text, first, times = np.unique(words.row_of_word() * n_terms + term, return_index=True, return_counts=True)
        row, term = np.divmod(in_text, n_terms)
        found, at, which, docs = np.unique(
            group[row + chunk.first_row] * n_terms + term, return_index=True, return_inverse=True, return_counts=True
        )
        occurrences = np.bincount(which, times, len(found)).astype(np.int64)
        word, of_lang = first[at], lang_hash[lang[row[at] + chunk.first_row]]
        if kept is not None:
            held = kept.hold(of_lang, data, starts[word], words.ends[word])
            found, word, of_lang, docs, occurrences = (x[held] for x in (found, word, of_lang, docs, occurrences))
        rows = pa.array(row_of_group[found // n_terms])
        columns = {name: batch[name].take(rows) for name in by}
        columns["term"] = _cut_out(data, starts[word], ends[word]).cast(pa.binary())
        columns |= {"docs": pa.array(docs), "n": pa.array(occurrences)}
        if size is not None:
            columns["mark"] = pa.array(_marks_of(of_lang, data, starts[word], ends[word]))
        yield pa.RecordBatch.from_pydict(columns)


def _count(docs: DataFrame, by: Sequence[str], size: int | None, kept: _KeptPrefixes | None) -> DataFrame:
    """Count prefixes or terms in each group, of those terms only that start with a kept prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(batch, by, size, kept)

    columns = [*(f"{name} string" for name in by), "term binary", "docs long", "n long"]
    sums = [F.sum("docs").alias("docs"), F.sum("n").alias("n")]
    if size is not None:
        columns.append("mark long")
        sums = [F.sum("docs").alias("docs"), F.min("mark").alias("mark")]
    counted = docs.select("lang", "source", "text").mapInArrow(count, ", ".join(columns))
    return counted.groupBy(*by, "term").agg(*sums)


def count_kept_terms(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, prefix_bytes: Sequence[int] = PREFIX_BYTES
) -> tuple[DataFrame, DataFrame]:
    """The kept terms with their occurrences n per lang, and the same per source, which has those of the lang as lang_n.

    docs has the text columns lang, source and text without nulls. A term is
    kept in a language if at least min_documents of its documents hold it.
    """
    prefixes = None
    for size in prefix_bytes:
        level = _count(docs, ["lang"], size, prefixes)
        prefixes = _KeptPrefixes(size, collect_marks(level.filter(F.col("docs") >= min_documents)))
    counts = store(_count(docs, ["lang", "source"], None, prefixes), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = store(terms.filter(F.col("docs") >= min_documents).select("lang", "term", "n"), "kept-terms")
    counts = counts.join(terms.withColumnRenamed("n", "lang_n"), ["lang", "term"])
    counts = counts.select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n")
    return terms, store(counts, "kept-counts")


def _share(n: Column, total: str = "total") -> Column:
    """The smoothed share of a term that occurs n times among all occurrences (total) of all kept terms (terms)."""
    wide = lambda column: column.cast("decimal(28,0)")
    parts = F.call_function("div", wide(n + 1) * F.lit(SHARE_UNIT), wide(F.greatest(F.col(total) + F.col("terms"), F.lit(1))))
    return parts + 1


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Sum how far the shares of each source depart from those of each other one, over the terms of one block."""
    lang, _, one, two = (value.as_py() for value in key)
    names = table["source"].combine_chunks().dictionary_encode()
    source, names = names.indices.to_numpy(), names.dictionary
    _, first = np.unique(source, return_index=True)
    base, tile = table["base"].to_numpy()[first], table["tile"].to_numpy()[first]
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, share = term[order], source[order], table["share"].to_numpy()[order]
    n_terms, total = int(term[-1]) + 1, np.zeros((len(names), len(names)), np.int64)
    step = max(_VALUES // len(names), 1)
    for start in range(0, n_terms, step):
        a, b = np.searchsorted(term, [start, start + step])
        shares = np.repeat(base[:, None], min(step, n_terms - start), axis=1)
        shares[source[a:b], term[a:b] - start] = share[a:b]
        for k in range(len(names)):
            total[k] += ((shares[k] - shares) ** 2 // shares).sum(axis=1)
    # Two sources of the same tile also meet beside other tiles, but count only where they are alone.
    left, right = np.nonzero((tile[:, None] != tile) | (one == two))
    absent = (base[left] - base[right]) ** 2 // base[right]
    columns = [pa.repeat(lang, len(left)), names.take(pa.array(left)), names.take(pa.array(right))]
    columns += [pa.array(total[left, right]), pa.repeat(n_terms, len(left)), pa.array(absent)]
    return pa.table(columns, names=["lang", "source", "item", "total", "seen", "absent"])


def _compare_sources(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """The departure of each source's shares from each other source's of its language, summed over all kept terms.

    Shares meet inside tasks: those of one block of terms and two tiles of
    sources at a time. Terms that neither source has are added by their number.
    """
    blocks = int(counts.count() // _COUNTS_PER_BLOCK) + 1
    tiles = F.ceil(F.count("*").over(Window.partitionBy("lang")) / _SOURCES)
    sources = sources.withColumns({"base": _share(F.lit(0)), "tiles": tiles})
    sources = sources.withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")))
    shares = counts.join(sources, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    columns = ["lang", "source", "tile", "tiles", "base", "block"]
    # Every source takes part in every block, also where it has none of the terms.
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    rows = shares.select(*columns, "term", _share(F.col("n")).alias("share")).unionByName(
        everywhere.select(*columns, F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("share"))
    )
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    rows = rows.withColumns({"one": F.least("tile", "other"), "two": F.greatest("tile", "other")})
    sums = (
        rows.groupBy("lang", "block", "one", "two")
        .applyInArrow(_compare, "lang string, source string, item string, total long, seen long, absent long")
        .filter("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum("total").alias("total"), F.sum("seen").alias("seen"), F.max("absent").alias("absent"))
    )
    value = F.col("total") + (F.col("terms") - F.col("seen")) * F.col("absent")
    return sums.join(sources.select("lang", "source", "terms"), ["lang", "source"]).select("lang", "source", "item", value.alias("value"))


def audit_source_divergence(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """How the sources of each language differ: one row per lang, source, part and item, with value and rank.

    The share of a term in a source is 1 + floor(10**9 * (n + 1) / (total +
    terms)), with n its occurrences there, total those of all kept terms, and
    terms the number of terms kept in the language. The departure of a share p
    from another one q is floor((p - q)**2 / q).

    Part ``pair`` has every other source of the language as item; its value is
    the departure from that source's shares, summed over all kept terms. Part
    ``term`` has the top_terms terms whose share departs most from the one in
    the whole language, of those that are more frequent in the source. Items
    are ranked from 1 by falling value, equal ones by their bytes.

    Terms are runs of ASCII letters, lower-cased, and non-ASCII characters. A
    null text, language or source counts as an empty one. Each row is a
    document of its own. A source without kept terms has no rows in part
    ``term``; a source alone in its language has none in part ``pair``.
    """
    text = lambda name, alias: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias)
    docs = docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "text"))
    terms, counts = count_kept_terms(docs, min_documents)
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sources = store(sources.join(langs, "lang", "left").na.fill(0), "term-sources")

    p, q = _share(F.col("n")).alias("p"), _share(F.col("lang_n"), "lang_total").alias("q")
    typical = counts.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p, q)
    excess = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    typical = typical.filter("p > q").select("lang", "source", "item", excess.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    pairs = _compare_sources(counts, sources).withColumn("rank", rank)
    order = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(order).unionByName(typical.withColumn("part", F.lit("term")).select(order))
