"""The corpus pipeline, from documents to token ids."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm import byte_bpe
from airshed.llm.jobs import rank_file


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Prose, junk, a benchmark passage and a credential, all made up for the test.
    draw = random.Random(1)
    known = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    word = lambda: draw.choice(known)
    prose = lambda: " ".join(word() for _ in range(120)) + "."
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(80))
    passage, secret = " ".join(word() for _ in range(15)), "AKIA" + "Q7" * 8
    rows = {i: junk() if i % 4 == 0 else prose() for i in range(200)}
    rows |= {1001: rows[1], 1002: rows[2] + " end", 1003: prose() + " " + passage, 1005: prose() + " " + secret}
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(c) for c in ("score", "n_words", "matches")}).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_takes_effect(spark, root):
    found = corpus_pipeline.run(spark, root)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_words", "matches", "n_tokens", "ids"]
    assert all((r.score, r.n_words, r.matches) == ("score", "n_words", "matches") for r in rows.values())
    good = {i for i in range(200) if i % 4}
    assert len(rows.keys() & good) > 0.95 * len(good) and len(rows.keys() - good - {1005}) < 5
    assert not {1001, 1002, 1003} & rows.keys() and rows[1005].text.endswith("[SECRET]")
    with open(rank_file(), "rb") as file:
        encoder = byte_bpe.encoding(file.read())
    assert all(r.ids == encoder.encode_ordinary(r.text) and r.n_tokens == len(r.ids) for r in rows.values())
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_no_documents_give_no_tokens(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.count() == 0 and docs.columns[-2:] == ["n_tokens", "ids"]
