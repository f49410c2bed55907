"""All stages of the corpus pipeline in a row, on rows that the test makes up."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    rng = random.Random(13)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    story = lambda words: ".\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(words // 12)) + "."
    good = [(number, story(240), ("en", "de")[number % 2], f"source {number % 3}") for number in range(60)]
    copied = [(100 + number, good[number][1], "en", "source 0") for number in range(5)]
    rows = [*good, *copied, good[7], (200, None, None, None), (201, "", "en", "source 0"), (202, "too short", "en", None),
            (203, story(60_000), "en", "source 1"), (204, story(120), None, None), (205, "again and again " * 100, "en", "source 2")]
    documents = spark.createDataFrame([(*row, len(row[1] or ""), "x") for row in rows], "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "decodes_back"]
    found = result.collect()
    assert all(row.decodes_back and row.n_tokens == len(row.ids) > 100 for row in found)
    # the long text makes source 1 larger than its share of the mix, which takes only some of its documents
    assert {row.doc_id for row in found} >= {row[0] for row in good if row[3] != "source 1"}
    assert not {row.doc_id for row in found} & {*range(100, 105), 200, 201, 202, 205}


def test_lines_are_counted_in_no_column_of_the_documents(spark):
    documents = spark.createDataFrame([(1, "one line of text\none line of text", "mine")], "doc_id long, text string, lines_dropped string")
    kept = corpus_pipeline.keep_lines_once(spark, documents, "").collect()
    assert [tuple(row) for row in kept] == [(1, "one line of text", "mine")]
