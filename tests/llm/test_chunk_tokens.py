"""Chunked BPE encoding against the tokenizer's own of whole texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainline.llm import chunk_tokens

PARTS = ["don't", "'s", "'", "<|endoftext|>", "<|start", "oftext|>", " ", "\n\t", "e", "́", "É", "ß", "İ", "Σ", "1", "23", "!!", "\xa0", "\x1c",
         "\x85", "각", "ᄀ", "ᅡ", "ᆨ", "ạ̇", "😀", "xyz", " the ", "\x00", "​", "﻿"]


@pytest.fixture(scope="module")
def model():
    return chunk_tokens.read_model()


def test_ids_equal_those_of_whole_texts(model, monkeypatch):
    monkeypatch.setattr(chunk_tokens, "CHUNK_BITS", 3)  # many joins, within words and letters too
    monkeypatch.setattr(chunk_tokens, "TABLE_CHARS", 100_000)
    monkeypatch.setattr(chunk_tokens, "BLOCK_CHARS", 20_000)
    table, rng = chunk_tokens.ChunkTable(model), random.Random(1)
    texts = ["", " ", "a" * 5000, "ab" * 5000, "x " * 5000, *("".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(20_000))]
    whole = table.model.encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, table.encode(texts), whole, strict=True):
        assert ids.tolist() == expected.ids, text


def test_shared_passages_are_cut_alike():
    rng = random.Random(2)
    words = lambda count: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))
    passage = words(1000)
    one, other = (set(chunk_tokens.chunks(f"{words(rng.randint(50, 99))} {passage} {words(77)}")) for _ in range(2))
    shared = sum(map(len, one & other))
    assert shared > 0.8 * len(passage)
    assert "".join(chunk_tokens.chunks(passage)) == passage


def test_a_very_long_text_without_white_space(model):
    text = "".join(np.random.default_rng(3).choice(list("abcdefgh1+/"), 1_000_000))
    table = chunk_tokens.chunk_table(model)
    ids, = table.encode([text])
    assert table.decode(ids).replace("</w>", "").replace(" ", "") == text


def test_round_trip_of_odd_rows(spark, model):
    texts = [(1, "One two"), (2, None), (3, ""), (4, "One two"), (5, "<|endoftext|> end")]
    df = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, ids string").repartition(2)
    found = {row.doc_id: row for row in df.select("doc_id", chunk_tokens.round_trip_digest(F.col("text"), model).alias("t")).select("doc_id", "t.*").collect()}
    tokenizer = chunk_tokens.chunk_table(model).model
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(found[doc_id])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                            hashlib.sha256(decoded.encode()).hexdigest())
    ids = df.select("doc_id", chunk_tokens.token_ids(F.col("text"), model).alias("ids"))
    back = {row.doc_id: row.text for row in ids.select("doc_id", chunk_tokens.decoded_text(F.col("ids"), model).alias("text")).collect()}
    assert back[1] == tokenizer.decode(tokenizer.encode("One two").ids) and back[2] == back[3] == ""
    assert df.where("false").select(chunk_tokens.round_trip_digest(F.col("text"), model)).collect() == []
