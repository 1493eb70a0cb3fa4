"""Near duplicates, mixing, sharding, WARC archives and the whole pipeline."""

import base64
import gzip
import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimsieve.llm import components, mixing, near_duplicates, sharding, warc

DOCS = "doc_id long, text string, source string, lang string"


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200}


def near_copies(seed=1):
    draw = random.Random(seed)
    texts = {0: None, 1: "", 2: "two words", 3: "two words", 4: " \n"}
    for base in range(6):
        words = [f"w{draw.randrange(10_000)}" for _ in range(120)]
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(10_000)}"
            texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize("block_sets", [1_500, 5])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)  # small blocks: groups are compared in parts
    texts = near_copies()
    grams = {}
    for k, text in texts.items():
        words = (text or "").split()
        if words:
            grams[k] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
    linked = defaultdict(set)
    for a in grams:
        for b in grams:
            if a != b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                linked[a].add(b)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in near_duplicates.link_near_duplicates(docs).collect():
        reached, frontier = {row.doc_id}, [row.doc_id]
        while frontier:
            new = linked[frontier.pop()] - reached
            reached |= new
            frontier += new
        assert (row.class_id, row.n_links) == (min(reached), len(linked[row.doc_id]))
    assert near_duplicates.link_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_and_null_ids_are_compared_by_text(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    near = one.replace("a39", "other")
    rows = [(1, one), (1, two), (1, two), (2, near), (None, two), (None, three), (None, three), (3, one), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.class_id or 0, row.n_links) for row in near_duplicates.link_near_duplicates(docs).collect())
    assert found == [(0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 0, 1), (0, 1, 2), (1, 1, 2), (1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2)]
    kept = [tuple(row) for row in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (None, three), (None, None), (None, None)], key=str)


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MAX_HASHES


def sized_documents(spark, rows=400):
    draw = random.Random(2)
    made = [(k, "w " * draw.randrange(60), ["hot", "b", "c", None][min(draw.randrange(8), 3)], None) for k in range(rows)]
    return spark.createDataFrame(made + [(rows, None, "b", "en"), (rows + 1, "", "empty", None)], DOCS)


def test_mix_meets_its_targets(spark):
    names = {name: F.lit("clash") for name in ("target", "passes", "cut", "rest", "last")}
    docs = sized_documents(spark).withColumns(names)
    rows = mixing.mix_sources(docs).collect()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        taken[row.source] += row.size * row.uses
        size[row.source] += row.size
        target[row.source] = row.target
        assert row.uses <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, wanted in target.items():
        assert wanted <= 2 * size[source] + 1e-6 and abs(taken[source] - wanted) <= 30
    again = {row.doc_id: row.uses for row in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {row.doc_id: row.uses for row in rows}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own_are_drawn_one_by_one(spark):
    rows = [(None, f"w{k // 2} " * 10, "none", None) for k in range(400)] + [(7, f"w{k} " * 10, "one", None) for k in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    uses = lambda table: sorted((r.source, r.text, r.uses) for r in mixing.mix_sources(table, weights=(1,), share=0.9).collect())
    mixed = uses(docs)
    for source in ("none", "one"):
        assert sum(n for name, _, n in mixed if name == source) == pytest.approx(360, abs=1)
    assert uses(docs.repartition(5)) == mixed


def test_heavier_documents_are_taken_first(spark):
    docs = spark.createDataFrame([(k, "w " * 10, "s", None) for k in range(2_000)], DOCS)
    weight = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    mixed = mixing.mix_sources(docs, weight, share=0.3).filter("uses > 0")
    assert mixed.filter("doc_id % 2 = 0").count() > 2.5 * mixed.filter("doc_id % 2 = 1").count()


def test_shards_are_even_and_keep_equal_texts_together(spark):
    made = [(k, f"text {k // 2} " * 5, f"s{k % 3}", "en") for k in range(2_000)]
    rows = sharding.assign_shards(spark.createDataFrame(made + [(9_000, None, None, None)], DOCS), shards=6).collect()
    sizes, slots, together = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        together[row.text_crc32].add(row.shard)
    assert len(rows) == 2_001 and sorted(sizes) == list(range(6))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(len(x) > 1 for x in together.values()) == 0


def test_one_text_in_most_rows_is_still_shared_out(spark):
    docs = spark.createDataFrame([(k, "same text", "s", "en") for k in range(3_000)], DOCS)
    counts = sharding.assign_shards(docs, shards=4).groupBy("shard").count().collect()
    assert len(counts) == 4 and all(650 < row["count"] < 850 for row in counts)
    assert sharding.assign_shards(docs.limit(0), shards=4).count() == 0


def test_groups_below_a_tenth_of_a_shard_stay_whole(spark):
    draw = random.Random(5)
    texts = [f"text {k} " * draw.randrange(1, 8) for k in range(3_000)]
    for group in range(40):  # each 3% to 9% of a shard
        texts += [f"copy {group:02d} " * 10] * draw.randrange(8, 22)
    docs = [(k, text, f"s{k % 4}", "en") for k, text in enumerate(texts)]
    rows = sharding.assign_shards(spark.createDataFrame(docs, DOCS), shards=7).collect()
    sizes, together = defaultdict(int), defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.size
        together[texts[row.doc_id]].add(row.shard)
    assert len(rows) == len(texts) and sorted(sizes) == list(range(7))
    assert all(len(shards) == 1 for shards in together.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_many_small_shards(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id + 100000) as text", "'s' as source", "'en' as lang")
    shards = sharding.assign_shards(docs, target_bytes=4_000).groupBy("shard").agg(F.sum("size").alias("bytes"), F.max("slot").alias("last"), F.count("*").alias("n"))
    rows = shards.collect()
    assert len(rows) == 60 and sum(row.n for row in rows) == 20_000
    assert all(row.last == row.n - 1 and 3_800 < row.bytes < 4_200 for row in rows)


# Made-up pages, some with text that looks like archive syntax.
PAGES = [
    (1, "http://a.example/1", "<p>one</p>"),
    (2, "http://a.example/2", "<p>one</p>"),
    (3, None, None),
    (4, "http://a.example/4\r\nX: y", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (5, "http://a.example/5", "é" * 10_000),
]


def test_archives_round_trip(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    rows = {row.record_id: row for row in warc.read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(rows) == 5 and all(row.problem is None for row in rows.values())
    for page, _, html in PAGES:
        row = rows[f"urn:page:{page}"]
        assert row.payload_bytes == len((html or "").encode())
        if page == 1:
            assert (row.record_type, row.refers_to) == ("revisit", "urn:page:2")
            assert row.payload_digest == rows["urn:page:2"].payload_digest
        else:
            assert row.record_type == "response" and bytes(row.payload).decode() == (html or "")


def test_large_pages_have_files_of_their_own(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 8)
    monkeypatch.setattr(warc, "SMALL_PAGE_BYTES", 1_000)
    pages = [(k, "u", f"{k} " + "x" * size) for k, size in enumerate([10] * 20 + [1_500] * 8 + [9_000] * 3)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(docs, f"{scratch_dir}/warc")
    rows = warc.read_archives(spark, f"{scratch_dir}/warc").select("file", "payload").collect()
    assert sorted(bytes(row.payload).decode() for row in rows) == sorted(html for _, _, html in pages)
    sizes = defaultdict(list)
    for row in rows:
        sizes[row.file].append(len(row.payload))
    assert sorted(map(len, sizes.values())) == [1, 1, 1, 4, 4, 4, 8, 8]
    assert all(sum(size) <= 9_100 for size in sizes.values())


def test_damaged_ranges_are_logged(spark, scratch_dir):
    parts = [record(k, b"body %d " % k * 50) for k in range(4)]
    parts[1] = parts[1].replace(b"Content-Length", b"Content-Width!")  # deliberately corrupted
    os.makedirs(f"{scratch_dir}/warc")
    for name, content in (("a.warc", b"".join(parts)), ("b.warc", parts[0] + b"tail"), ("c.warc", b"")):
        with open(f"{scratch_dir}/warc/{name}", "wb") as file:
            file.write(content)
    found = warc.salvage_archives(spark, f"{scratch_dir}/warc", f"{scratch_dir}/gaps")
    assert sorted(row.record_id for row in found.collect()) == ["urn:r:0", "urn:r:0", "urn:r:2", "urn:r:3"]
    gaps = {(os.path.basename(row.file), row.offset, row.length) for row in spark.read.parquet(f"{scratch_dir}/gaps").collect()}
    assert gaps == {("a.warc", len(parts[0]), len(parts[1])), ("b.warc", len(parts[0]), 4)}


def record(number, body):
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:r:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (number, len(body), body)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_damage(pack):
    parts = [pack(record(k, b"body %d " % k * 50)) for k in range(5)]
    damaged = bytearray(b"".join(parts))
    start = len(parts[0]) + len(parts[1])
    damaged[start + 5 : start + 60] = b"?" * 55  # deliberately corrupted
    data = bytes(damaged) + parts[0][:40]
    rows = list(warc.read_records(data))
    good = [row["record_id"] for row in rows if row["problem"] is None]
    assert good == ["urn:r:0", "urn:r:1", "urn:r:3", "urn:r:4"]
    gaps = [(row["offset"], row["length"]) for row in rows if row["problem"]]
    assert gaps == [(start, len(parts[2])), (len(damaged), 40)]
    assert sum(row["length"] for row in rows) == len(data)
    assert list(warc.read_records(b"")) == []


def test_reader_saves_the_records_of_damaged_members():
    draw = random.Random(4)
    bodies = [draw.randbytes(3_000).hex().encode() for _ in range(40)]
    parts = [record(k, body) for k, body in enumerate(bodies)]
    names = lambda data: [row["record_id"] for row in warc.read_records(data) if row["problem"] is None]
    all_names = [f"urn:r:{k}" for k in range(40)]
    bad = parts[:7] + [parts[7].replace(b"Content-Length: 6", b"Content-Length: 7")] + parts[8:]  # deliberately corrupted
    for level in (0, 6):
        whole = gzip.compress(b"".join(parts), level)
        assert names(whole) == all_names
        assert names(gzip.compress(b"".join(bad), level)) == all_names[:7] + all_names[8:]
        assert names(whole[:-4]) == all_names
        half = names(whole[: len(whole) // 2] + gzip.compress(parts[39]))
        assert half[-1] == "urn:r:39" and half[:-1] == all_names[: len(half) - 1] and len(half) >= 19
        problems = [row["problem"] for row in warc.read_records(whole[: len(whole) // 2]) if row["problem"]]
        assert problems == ["gzip member is cut off"]
    broken = bytearray(whole)
    broken[len(broken) // 2 : len(broken) // 2 + 200] = b"?" * 200  # deliberately corrupted
    found = names(bytes(broken))
    assert len(found) >= 15 and found == all_names[: len(found)]
    wrong_sum = lambda content: gzip.compress(content)[:-8] + bytes(8)
    assert names(wrong_sum(b"".join(parts))) == []  # any of them may hold the fault
    sha1 = b"WARC-Payload-Digest: sha1:%s\r\nContent-Length" % hashlib.sha1(bodies[5]).hexdigest().encode()
    parts[5] = parts[5].replace(b"Content-Length", sha1)
    assert names(wrong_sum(b"".join(parts))) == ["urn:r:5"]


@pytest.mark.parametrize("algorithm", ["sha1", "sha256", "md5"])
@pytest.mark.parametrize("encode", [bytes.hex, lambda digest: base64.b32encode(digest).decode()])
def test_digests_of_other_kinds(algorithm, encode):
    def with_digest(stated):
        header = f"Content-Length: 4\r\nWARC-Payload-Digest: {stated}\r\n".encode()
        return list(warc.read_records(record(1, b"body").replace(b"Content-Length: 4\r\n", header)))[0]["problem"]

    digest = lambda body: f"{algorithm}:{encode(hashlib.new(algorithm, body).digest())}"
    assert with_digest(digest(b"body")) is None
    assert with_digest(digest(b"other")) == "payload does not match its digest"
    assert with_digest("blake3:0123") is None


def test_pipeline_on_odd_rows(spark, scratch_dir):
    import corpus_pipeline

    words = [" ".join(f"w{(k * 7919 + i * i) % 5_003}" for i in range(60)) for k in range(30)]
    rows = [(k, words[k % 20], f"s{k % 3}", "en", k) for k in range(30)] + [(40, None, None, None, 1), (41, "", "s1", "en", 2)]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, DOCS + ", kept long")  # an extra column with a name that a stage also uses
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, words[3])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        current, counts = table, []
        for _, stage in corpus_pipeline.STAGES:
            before, current = current, stage(spark, current, scratch_dir)
            counts.append(current.count())
            if stage is not corpus_pipeline.STAGES[-1][1]:
                assert current.columns == before.columns
        if table is docs:
            assert counts[:3] == [31, 20, 19] and counts[3] == counts[4] > 19
            assert set(before.columns) < set(current.columns)
        else:
            assert counts == [0] * 5


def test_a_shard_can_be_read_alone(spark, scratch_dir):
    import corpus_pipeline

    words = [" ".join(f"w{(k * 7919 + i * i) % 5_003}" for i in range(60)) for k in range(40)]
    rows = [(k, text, f"s{k % 3}", "en") for k, text in enumerate(words)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, words[3])], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch_dir)
    folder = os.path.dirname(os.path.dirname(result.inputFiles()[0])).removeprefix("file:")
    alone = spark.read.parquet(f"{folder}/shard=5").collect()
    assert alone and [row.slot for row in alone] == list(range(len(alone)))
    assert all(row.text == words[row.doc_id] for row in alone)
    assert sorted(row.doc_id for row in alone) == sorted(row.doc_id for row in result.filter("shard = 5").collect())
