"""Tables whose other columns have the operators' own names keep those columns, and nothing crashes."""

import pytest
from pyspark.sql import functions as F

from airshed.llm import (byte_bpe, compression_quality, decontamination, near_duplicates, repeated_words, secret_scan,
                         suffix_dedup, url_filter)
from airshed.llm.jobs import URL_RULES, rank_file

NAMES = ["key", "ratio", "score", "n_words", "ids", "n", "block", "value", "node", "kind", "start", "group", "chunk", "a"]


@pytest.fixture(scope="module")
def odd(spark):
    # Made up for the test: one text is long enough to be encoded in chunks.
    docs = spark.createDataFrame([(1, "a plain text"), (2, "word " * 300), (3, None)], "doc_id long, text string")
    return docs.withColumns({n: F.lit(n) for n in NAMES})


def kept(df, replaced=()):
    rows = df.collect()
    assert len(rows) == 3 and all(r[n] == n for r in rows for n in NAMES if n not in replaced)


def test_operators_that_add_columns_keep_the_others(spark, odd):
    kept(byte_bpe.decode_ids(byte_bpe.encode_texts(odd, rank_file(), chunk_chars=100, overlap_chars=20), rank_file()), ["ids"])
    benchmark = odd.select(F.col("doc_id").alias("item_id"), "text", "key", "n")
    kept(decontamination.benchmark_overlap(odd, benchmark), ["n_words"])
    kept(url_filter.judge_urls(odd.withColumnRenamed("text", "url"), URL_RULES), ["ratio"])
    model = compression_quality.fit_compression_classifier(odd, odd.select("doc_id", F.lit(1).alias("quality"), "score"))
    kept(compression_quality.score_quality(odd, model), ["score"])
    kept(secret_scan.redact_secrets(odd))


def test_other_operators_accept_such_tables(odd):
    for found in (suffix_dedup.repeated_bytes(odd), repeated_words.repeated_words(odd),
                  near_duplicates.near_duplicates(odd), secret_scan.secrets_by_document(odd)):
        assert found.count() == 3
