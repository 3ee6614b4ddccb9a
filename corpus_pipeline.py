"""From raw documents to token ids: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import byte_bpe, decontamination, near_duplicates, secret_scan
from airshed.llm.blocks import stored
from airshed.llm.jobs import GOOD_SCORE, rank_file, scored_documents
from airshed.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    scored = scored_documents(rows, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, a similarity of 0.8 or more."""
    return near_duplicates.one_of_each(docs, similarity=0.8, shingle_words=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark passage."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; the ids stand beside the text that they decode to, in place of columns with their names."""
    docs = docs.drop("n_tokens", "ids")
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_file()), rank_file())
    return encoded.withColumns({"text": F.col("decoded").cast("string"), "n_tokens": F.size("ids").cast("long")}) \
        .select(*docs.columns, "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
