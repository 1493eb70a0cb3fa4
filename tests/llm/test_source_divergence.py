"""The audit of word use by source against plain Python counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from claimsieve.llm import marks, source_divergence

DOCS = "doc_id long, text string, lang string, source string, n string, term string"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted_directly(rows, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = set()
    for lang in held:
        kept = [word for word, n in held[lang].items() if n >= 3]
        own = {source: counts[l, source] for l, source in counts if l == lang}
        whole = sum(own.values(), Counter())

        def shares(count):
            total = sum(count[word] for word in kept) + len(kept)
            return {word: 1 + 10**9 * (count[word] + 1) // total for word in kept}

        p, q = {source: shares(count) for source, count in own.items()}, shares(whole)
        departure = lambda a, b: (a - b) ** 2 // b
        for source in own:
            pairs = {other: sum(departure(p[source][w], p[other][w]) for w in kept) for other in own if other != source}
            terms = {w: departure(p[source][w], q[w]) for w in kept if own[source][w] and p[source][w] > q[w]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                found |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("sources_in_task", [256, 2])
def test_agrees_with_direct_counts(spark, monkeypatch, sources_in_task):
    monkeypatch.setattr(source_divergence, "_SOURCES", sources_in_task)
    monkeypatch.setattr(source_divergence, "_COUNTS_PER_BLOCK", 100)
    monkeypatch.setattr(source_divergence, "_VALUES", 50)
    draw = random.Random(4)
    words = [draw.choice("ABcdé東") * draw.randrange(1, 4) + draw.choice(["", "tail", "tails", "TAILED"]) for _ in range(80)]
    rows = [
        (k, draw.choice(["-", " 7 "]).join(draw.choices(words, k=draw.randrange(25))), draw.choice(["en", "fr"]), f"s{draw.randrange(6)}", "x", "y")
        for k in range(150)
    ]
    rows += [(None, None, None, None, None, None), (1, "only", "xx", "a", None, None), (2, "once", "xx", None, None, None)]
    rows += [(3, "same words", "de", source, None, None) for source in "aabb"] + [(4, "word " * 3_000, "en", "s1", None, None)]
    found = source_divergence.audit_source_divergence(spark.createDataFrame(rows, DOCS), top_terms=5).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == counted_directly(rows, 5)


def test_no_documents(spark):
    assert source_divergence.audit_source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_rare_prefixes_are_not_extended(spark):
    rows = [(k, f"common rare{k}", "en", "s") for k in range(3)] + [(9, "zebra", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    level = source_divergence._count(docs, ["lang"], 3, None)
    assert {bytes(r.term): r.docs for r in level.collect()} == {b"com": 3, b"rar": 3, b"zeb": 1}
    kept = source_divergence._KeptPrefixes(3, marks.collect_marks(level.filter("docs >= 3")))
    level = source_divergence._count(docs, ["lang"], 5, kept)
    assert {bytes(r.term): r.docs for r in level.collect()} == {b"commo": 3, b"rare": 3}
