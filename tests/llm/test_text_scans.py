"""Quality counts, personal data, licenses, benchmark leaks and languages against plain-Python versions."""

import itertools
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import decontamination, jobs, language, licenses, linear_text_model, personal_data, quality_rules
from claimsieve.llm import site_quality

LONG = "word " * 30_000 + "end"
ODD_TEXTS = [None, "", "  \n\t ", "one", "a b c a b c a b c", "é ü\n\né ü\né ü #1", LONG, "x" * 50_000, "same", "same"]


def odd_documents(spark, extra=""):
    rows = [(k, text, None if k % 4 == 0 else f"s{k % 2}", None, "kept value") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string, {extra or 'note'} string")


def blank_model():
    return linear_text_model.fit(np.zeros((0, 1)), np.zeros(0), np.zeros(0, bool))


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_of_odd_texts(spark):
    docs = odd_documents(spark, extra="n_words")  # a clashing name is replaced
    rows = quality_rules.apply_quality_rules(docs, blank_model()).collect()
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected_counts(ODD_TEXTS[row.doc_id])
        assert row.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (row.base_failed and row.kept)
    assert len(rows) == len(ODD_TEXTS)
    assert quality_rules.apply_quality_rules(docs.limit(0), blank_model()).count() == 0


def test_classifier_on_held_out_labels(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = jobs.read_table(spark, tables, "documents"), jobs.read_table(spark, tables, "labels")
    for_training = labels.filter("doc_id % 3 != 0")
    model = linear_text_model.train(docs, for_training)
    judged = site_quality.judge_documents(docs, model, jobs.good_share(for_training))
    rows = judged.join(labels.filter("doc_id % 3 = 0"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(rows.collect())
    assert kept[1] > 0.98 and kept[0] < 0.15


def test_training_holds_the_features_once(spark):
    rows = [(k, " ".join(f"{'good' if k % 2 else 'poor'}{(k * i) % 97}" for i in range(60)), k % 2) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    tracemalloc.start()
    try:
        linear_text_model.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * len(rows) * 4 * (linear_text_model.FAMILIES << linear_text_model.BUCKET_BITS)


def test_sparse_sites_are_drawn_to_their_host(spark):
    rows = [("a", "a/1", 0.9)] * 200 + [("a", "a/2", 0.1)] + [("b", "b/1", 0.2)] * 200
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    rates = {r.path.k0: r for r in site_quality.site_rates(scored, ["host"], ["path"]).collect()}
    assert rates["a/1"].path_rate == pytest.approx(0.9, abs=0.02)
    assert rates["b/1"].path_rate == pytest.approx(0.2, abs=0.02)
    assert rates["a/2"].path_rate > 0.3  # one document alone does not make a bad path


def test_a_document_is_no_evidence_for_its_own_site(spark):
    rows = [("a", "a/1", 0.9)] * 30 + [("a", "a/2", 0.1), ("a", "a/2", 0.8)] + [("b", "b/1", 0.3)] * 20 + [("c", "c/1", 0.1)]
    scored = spark.createDataFrame(rows, "host string, path string, p double")
    sites = site_quality.site_rates(scored, ["host"], ["path"])
    for row in sites.withColumn("others", site_quality.without_own(F.struct("*"), F.lit(0.1))).collect():
        # The same averages by hand, over the rows but one of score 0.1.
        rate = row.corpus
        for level, site in ((row.in_host, row.path.k0[0]), (row.in_path, row.path.k0)):
            scores = [p for _, path, p in rows if path.startswith(site)]
            rate = (sum(scores) - 0.1 + level.worth * rate) / (len(scores) - 1 + level.worth)
        assert row.others == pytest.approx(rate)
        if row.path.k0 == "c/1":
            assert row.others == pytest.approx(row.corpus)  # nothing else is known of this site


def test_site_quality_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark, extra="kept")
    rows = {r.doc_id: r for r in site_quality.judge_documents(docs, blank_model()).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [rows[k].kept for k in range(4)] == [False, False, False, True]
    assert site_quality.judge_documents(docs.limit(0), blank_model()).count() == 0


# Made-up personal data: reserved example domains, test card and account numbers.
PERSONAL = (
    "Mail a.b@mail.example.com, or x@@y.example.org. Host 10.0.0.255, not 10.0.0.256. "
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Call +1 (212) 555-0100. "
    "Account GB82 WEST 1234 5698 7654 32. His ssn is 078-05-1120."
)


def test_personal_data_kinds_and_checksums():
    found = [(span.kind, PERSONAL[span.start : span.end]) for span in personal_data.find_spans(PERSONAL)]
    assert found == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("national_id", "078-05-1120"),
    ]
    assert not personal_data.find_spans("Part 078-05-1120 of the list")  # nothing nearby names the kind
    assert "4111 1111 1111 1111" not in personal_data.mask_personal_data(PERSONAL)


def test_accounts_before_other_words():
    # Made-up sentences around the example account numbers of the IBAN standard.
    for account in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        for rest in ("", " EUR 50", " BIC COBADEFF", " DE89370400440532013000", " A B C D E F G H", ", EUR"):
            text = f"REF AB12 TO {account}{rest}"
            found = [text[s.start : s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
            assert found == [account] + [rest.strip()] * rest.startswith(" DE89"), text
    assert personal_data.mask_personal_data("Pay DE89370400440532013000 EUR 50") == "Pay <iban> EUR 50"


def test_email_search_equals_the_plain_pattern():
    draw = random.Random(5)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    for _ in range(3_000):
        text = "".join(draw.choice("ab1@.-+ é") for _ in range(draw.randrange(30)))
        got = [(s.start, s.end) for s in personal_data.find_spans(text) if s.kind == "email"]
        assert got == [match.span() for match in plain.finditer(text)], text


def test_personal_data_of_odd_texts(spark):
    rows = personal_data.summarize_spans(personal_data.find_personal_data(odd_documents(spark))).collect()
    assert len(rows) == len(ODD_TEXTS) and all(row.spans == "" and row.n_email == 0 for row in rows)


def test_license_blocks_equal_a_full_comparison(spark):
    draw = random.Random(3)
    pieces = [text for _, text in licenses.TEMPLATES] + ["under the mit", "license version", "word " * 20, "MIT\nLicense"]
    texts = [None, "", LONG] + [" ".join(draw.choices(pieces, k=draw.randrange(1, 6))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for row in licenses.scan_licenses(docs).collect():
        words, expected = split(texts[row.doc_id]), set()
        for start in range(0, len(words), licenses.BLOCK_STEP):
            block = set(words[start : start + 2 * licenses.BLOCK_STEP])
            for label, template in licenses.TEMPLATES:
                wanted = set(split(template))
                if len(wanted & block) >= licenses.CONTAINMENT * len(wanted):
                    expected.add((start, label))
        assert {(n.word, n.label) for n in row.notices} == expected
        assert row.n_words == len(words)
        phrases = sum(words[k : k + 2] == ["mit", "license"] for k in range(len(words)))
        assert sum(p.label == "mit" for p in row.phrases) == phrases


@pytest.mark.parametrize("length", [33, 160, 1_500])
def test_long_notices_are_found_at_any_position(spark, length):
    draw = random.Random(length)
    notice = [f"term{draw.randrange(700)}" for _ in range(length)]  # made-up words for a license text
    changed = [word if k % 25 else "other" for k, word in enumerate(notice)]
    near_miss = [word if word[-1] > "1" else "other" for word in notice]
    rows = [(start, "filler " * start + " ".join(changed if start % 2 else notice) + " end" * (start % 5)) for start in range(0, 2 * length, 7)]
    docs = spark.createDataFrame([*rows, (-1, " ".join(near_miss)), (-2, None)], "doc_id long, text string")
    templates = (("long", " ".join(notice)), *licenses.TEMPLATES)
    found = {row.doc_id: {notice.label for notice in row.notices} for row in licenses.scan_licenses(docs, templates=templates).collect()}
    assert found == {start: {"long"} for start, _ in rows} | {-1: set(), -2: set()}


def test_masks_find_every_pair_of_replaced_words():
    span = decontamination.WINDOW_WORDS
    for replaced in itertools.combinations(range(span), span - decontamination.EQUAL_WORDS):
        places = [{at + k for k in mask} for mask in decontamination.MASKS for at in range(span - mask[-1])]
        assert any(not place & set(replaced) for place in places)


def test_leaks_with_replaced_words(spark):
    words = [f"w{k}" for k in range(40)]
    changed = [f"other{k}" if k in (4, 9, 17, 22, 30) else w for k, w in enumerate(words)]
    texts = {
        0: "intro " + " ".join(words) + " outro",
        1: "Intro, " + " ".join(changed).upper(),
        2: " ".join(words[:12]),  # too short a part
        3: " ".join(reversed(words)),
        4: None,
        5: "",
        6: " ".join(words[20:]),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "too short")], "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.find_benchmark_overlaps(docs, items).collect()}
    assert set(found) == {0, 1, 6} and all(row.item_id == 7 for row in found.values())
    assert (found[0].start, found[0].words, found[0].equal_words) == (1, 40, 40)
    assert found[1].equal_words == 35 and found[6].item_start == 20
    assert {r.doc_id for r in decontamination.remove_leaked_documents(docs, items).collect()} == {2, 3, 4, 5}
    assert decontamination.find_benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    texts = ["So: what is the capital of France? What is the capital of France?", "what is the capital of Spain", "the capital", "w " * 12, "w " * 11]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "What is the capital of France?"), (2, "w " * 12), (3, "Spain"), (4, "?"), (5, " ".join(f"long{k}" for k in range(20)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 0, 6, 6), (1, 3, 5, 0, 1, 1), (3, 2, 0, 0, 12, 12)]
    assert {row.doc_id for row in decontamination.remove_leaked_documents(docs, benchmark).collect()} == {2, 4}


def test_leaks_equal_a_comparison_at_every_place(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(12)] + [f"rare{k}" for k in range(300)]
    items = {f"q{k}": [draw.choice(vocabulary) for _ in range(draw.choice([5, 12, 13, 14, 30, 60]))] for k in range(30)}
    texts = {}
    for k in range(400):
        item = draw.choice(list(items.values()))
        a, b = sorted(draw.choices(range(len(item) + 1), k=2))
        part = [draw.choice(vocabulary) if draw.random() < 0.12 else word for word in item[a:b]]
        texts[k] = [draw.choice(vocabulary) for _ in range(draw.randrange(9))] + part + draw.choices(vocabulary, k=draw.randrange(9))
    expected = {}
    for doc, text in texts.items():
        for name, item in items.items():
            size, best = len(item), 0
            window, needed = (13, 11) if size >= 13 else (size, size)
            for start in range(-size + 1, len(text)):
                same = {i for i in range(size) if 0 <= start + i < len(text) and text[start + i] == item[i]}
                runs = range(max(-start, 0), min(size, len(text) - start) - window + 1)
                close = [i for i in runs if len(same & set(range(i, i + window))) >= needed]
                if close:
                    best = max(best, len(same & set(range(close[0], close[-1] + window))))
            if best:
                expected[doc, name] = best
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(name, " ".join(item)) for name, item in items.items()], "item_id string, text string")
    found = decontamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert len(expected) > 50 and {(row.doc_id, row.item_id): row.equal_words for row in found} == expected
    leaked = {doc for doc, _ in expected}
    assert {row.doc_id for row in decontamination.remove_leaked_documents(docs, benchmark).collect()} == set(texts) - leaked


def test_a_million_equal_words_are_compared_in_seconds(spark):
    docs = spark.createDataFrame([(None, "same " * 1_000_000, 1), (None, "same " * 20, 2)], "doc_id long, text string, row int")
    benchmark = spark.createDataFrame([(1, "same " * 60), (1, "same " * 60)], "item_id long, text string")
    begun = time.monotonic()
    found = decontamination.find_benchmark_overlaps(docs, benchmark).collect()
    assert sorted((row.words, row.equal_words) for row in found) == [(20, 20), (60, 60)]
    assert time.monotonic() - begun < 60


def test_languages_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = jobs.identify_languages(spark, tables).join(jobs.read_table(spark, tables, "documents"), "doc_id")
    hits = rows.filter("held_out and lang is not null").selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert hits > 0.98


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark)
    assert language.train(docs) is None  # no row has a language
    learned = language.train(spark.createDataFrame([(1, "la casa", "es"), (2, "das haus", "de")], "doc_id long, text string, lang string"))
    for model in (None, learned):
        rows = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
        assert all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in range(3))
        assert all(0 <= r.score <= 1 for r in rows.values())
