"""Token ids against the tiktoken library, and texts through encoding and back."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from claimsieve.llm import byte_pairs, jobs

TEXTS = [
    None,
    "",
    " ",
    "It's 12345 o'clock, isn't it?\n\n  \tYES!!! ",
    "naïve café – 東京 🙂🙂 ٣٤٥ \u0000​",
    "<|endoftext|> <unk> ▁ ▁Ġ",
    "a" * 5_000 + " " * 300 + "b",
]


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def tokens(request):
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def reference(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_tiktoken_and_decode_to_the_text(spark, tokens):
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "id int, text string, ids string")
    encoded = docs.select("id", "text", byte_pairs.encode_texts(F.col("text"), tokens).alias("ids"))
    known = reference(tokens)
    for row in encoded.withColumn("back", byte_pairs.decode_ids(F.col("ids"), tokens)).collect():
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    assert encoded.limit(0).count() == 0
    nothing = spark.range(1).select(byte_pairs.decode_ids(F.lit(None).cast("array<int>"), tokens).alias("back"))
    assert bytes(nothing.first().back) == b""


def test_segments_and_forgotten_pretokens_change_nothing(tokens, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SEGMENT", 7)
    monkeypatch.setattr(byte_pairs, "_KNOWN_PRETOKENS", 5)
    encoder, known = byte_pairs.BytePairEncoder(byte_pairs.sentencepiece_model(tokens), byte_pairs.SPLIT_PATTERN), reference(tokens)
    draw = random.Random(3)
    for _ in range(500):
        text = "".join(draw.choice("ab'st  \n\r\t1é🙂.　 ") for _ in range(60))
        assert encoder.encode(text).tolist() == known.encode_ordinary(text)


def test_a_token_that_no_merges_lead_to_stays_whole():
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]  # neither ab nor bc is a token
    encoder = byte_pairs.BytePairEncoder(byte_pairs.sentencepiece_model(tokens), byte_pairs.SPLIT_PATTERN)
    assert encoder.encode("abc abcd").tolist() == reference(tokens).encode_ordinary("abc abcd")


def test_vocabulary_with_gaps_is_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        byte_pairs.read_vocabulary(str(path))


def test_texts_are_encoded_once_for_ids_and_decoding(spark, capsys):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs.encode_documents(spark, tables).explain()
    evaluated = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert len(evaluated) == 2 and sum("encode(" in line.split("],")[0] for line in evaluated) == 1


def test_digests_of_all_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {row.doc_id: row.text or "" for row in jobs.read_table(spark, tables, "documents").collect()}
    texts = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    expected = dict(texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256)).collect())
    assert {row.doc_id: row.decoded_sha256 for row in jobs.encode_documents(spark, tables).collect()} == expected
