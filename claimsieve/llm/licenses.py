"""Finds license notices in texts by an exact set-similarity join with notice templates.

Texts are cut into overlapping blocks of words, long enough for each template
to lie wholly in one wherever it stands. A block matches a template when
it holds at least 9 in 10 of the template's distinct words. Words are ordered
by how rare they are in the whole corpus. A matching block must hold one of the
few rarest words of the template (prefix filter), must be long enough (length
filter), and is given up as soon as too few words remain to reach the threshold
(positional filter). No match is lost by the filters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from claimsieve.llm.textarrays import LOWER_ALPHANUMERIC, TextChunk, Words, find_words, lower_ascii, text_chunks

# Phrases that name a license wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices of public licenses, as (label, words).
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
CONTAINMENT = 0.9
# Blocks start at every so many words, and hold twice as many. For longer templates both are doubled
# until a step is no shorter than the template.
BLOCK_STEP = 32

_FILTER_BITS = 16


def _words(chunk: TextChunk) -> Words:
    return find_words(TextChunk(chunk.first_row, lower_ascii(chunk.data), chunk.offsets), LOWER_ALPHANUMERIC)


def _word_hashes(text: str) -> np.ndarray:
    return np.concatenate([_words(chunk).hashes for chunk in text_chunks(pa.array([text]))])


def _find_any(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are among the wanted ones."""
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[wanted >> np.uint64(64 - _FILTER_BITS)] = True
    maybe = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
    return maybe[np.isin(hashes[maybe], wanted)]


def count_template_words(docs: DataFrame, templates, text_col: str = "text") -> dict[int, int]:
    """How often each word of the templates occurs in all texts, by word hash."""
    wanted = np.unique(np.concatenate([_word_hashes(text) for _, text in templates]))

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes = _words(chunk).hashes
                found = hashes[_find_any(hashes, wanted)]
                total += np.bincount(np.searchsorted(wanted, found), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(total)], names=["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"] % 2**64: row["n"] for row in counts.collect()}  # one row per template word


@dataclass(frozen=True)
class NoticeTemplate:
    label: str
    words: np.ndarray  # distinct, the rarest first
    needed: int
    step: int

    @staticmethod
    def build(label: str, text: str, frequency: dict[int, int], containment: float) -> NoticeTemplate:
        hashes = _word_hashes(text)
        words = sorted({int(h) for h in hashes}, key=lambda h: (frequency.get(h, 0), h))
        needed = max(int(np.ceil(containment * len(words) - 1e-9)), 1)
        step = BLOCK_STEP
        while step < len(hashes):
            step *= 2
        return NoticeTemplate(label, np.array(words, np.uint64), needed, step)

    @property
    def prefix(self) -> np.ndarray:
        """A block without any of these words misses too many to match."""
        return self.words[: len(self.words) - self.needed + 1]

    def contained(self, block: np.ndarray) -> float:
        """The share of the template's words in the block, or 0 below the threshold."""
        if len(block) < self.needed:
            return 0.0
        present, missing = 0, 0
        known = set(block.tolist())
        for word in self.words.tolist():
            present, missing = (present + 1, missing) if word in known else (present, missing + 1)
            if missing > len(self.words) - self.needed:
                return 0.0
        return present / len(self.words)


class _Scanner:
    def __init__(self, templates: list[NoticeTemplate], phrases: dict[str, str]):
        self.templates = {step: [t for t in templates if t.step == step] for step in sorted({t.step for t in templates})}
        self.prefixes = {step: np.unique(np.concatenate([t.prefix for t in same])) for step, same in self.templates.items()}
        self.phrases = [(_word_hashes(phrase), label) for phrase, label in phrases.items()]

    def phrase_places(self, words: Words) -> list[tuple[int, int, str]]:
        """(row, word, label) of each phrase."""
        found = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(words.hashes[: max(len(words.hashes) - len(phrase) + 1, 0)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[words.hashes[at + k] == phrase[k]]
            row = np.searchsorted(words.row_first, at, "right") - 1
            inside = at + len(phrase) <= words.row_first[row + 1]
            found += [(int(r), int(a - words.row_first[r]), label) for r, a in zip(row[inside], at[inside])]
        return found

    def notices(self, words: Words) -> list[tuple[int, int, str, float]]:
        """(row, first word of the block, label, containment) of each matching block."""
        found = []
        for step, templates in self.templates.items():
            at = _find_any(words.hashes, self.prefixes[step])
            row = np.searchsorted(words.row_first, at, "right") - 1
            block = (at - words.row_first[row]) // step
            for r, b in sorted({(int(r), int(b) - back) for r, b in zip(row, block) for back in (0, 1) if b >= back}):
                start = words.row_first[r] + b * step
                hashes = words.hashes[start : min(start + 2 * step, words.row_first[r + 1])]
                for template in templates:
                    if share := template.contained(hashes):
                        found.append((r, b * step, template.label, share))
        return found

    def scan(self, chunk: TextChunk) -> list[dict]:
        words = _words(chunk)
        rows = [{"n_words": int(n), "phrases": [], "notices": []} for n in words.counts()]
        for row, word, label in self.phrase_places(words):
            rows[row]["phrases"].append({"word": word, "label": label})
        for row, word, label, share in self.notices(words):
            rows[row]["notices"].append({"word": word, "label": label, "containment": share})
        return rows


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates=TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Add n_words, phrases (word, label) and notices (word, label, containment) to each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased, counted from 0. A notice's word is the first of its block, and
    overlapping blocks are reported each. A null or empty text has no words and
    empty arrays. Columns of the added names are replaced.
    """
    frequency = count_template_words(docs, templates, text_col)
    scanner = _Scanner([NoticeTemplate.build(*template, frequency, containment) for template in templates], phrases)
    place = [("word", pa.int64()), ("label", pa.string())]
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("phrases", pa.list_(pa.struct(place))),
            ("notices", pa.list_(pa.struct([*place, ("containment", pa.float64())]))),
        ]
    )

    @arrow_udf(
        "n_words long, phrases array<struct<word: long, label: string>>, "
        "notices array<struct<word: long, label: string, containment: double>>"
    )
    def scan(text: pa.Array) -> pa.Array:
        return pa.array([row for chunk in text_chunks(text) for row in scanner.scan(chunk)], kind)

    names = ("n_words", "phrases", "notices")
    scanned = docs.withColumn("_scanned", scan(text_col))
    return scanned.withColumns({name: F.col(f"_scanned.{name}") for name in names}).drop("_scanned")


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """Replace phrases and notices by their number, first and last place, labels and a score.

    n_base, first_word, last_word and base_labels tell about the phrases; labels
    has those of the notices too, both sorted and comma-joined. score is 1 with
    a phrase, else the largest containment, or 0 without any.
    """
    labels = lambda column: F.transform(column, lambda x: x["label"])
    joined = lambda column: F.concat_ws(",", F.array_sort(F.array_distinct(column)))
    starts = F.transform("phrases", lambda x: x["word"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda x: x["containment"])), F.lit(0.0))
    return scanned.withColumns(
        {
            "n_base": F.size("phrases").cast("long"),
            "first_word": F.array_min(starts),
            "last_word": F.array_max(starts),
            "base_labels": joined(labels("phrases")),
            "labels": joined(F.concat(labels("phrases"), labels("notices"))),
            "score": F.when(F.size("phrases") > 0, 1.0).otherwise(best),
        }
    ).drop("phrases", "notices")
