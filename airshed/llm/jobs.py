"""The corpus jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (byte_bpe, compression_quality, decontamination, fill_in_middle, graph_search,
                         merkle_manifest, near_duplicates, repeated_words, reply_trees, secret_scan, suffix_dedup,
                         token_counts, url_filter)
from airshed.sources.tables import read_table

#: Scores from here on count as good.
GOOD_SCORE = 0.3

#: Host, start of the path, and what happens to URLs under both.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

#: Documents with more tokens than this do not fit one training sequence.
SEQUENCE_TOKENS = 2048

FILL_SEED = 42


def rank_file() -> str:
    """The rank file of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once byte strings that an earlier one holds are gone."""
    return suffix_dedup.repeated_bytes(_texts(spark, root)).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
        .alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once passages that stand more than once are gone."""
    return repeated_words.repeated_words(_texts(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each document's quality score, learned from the labelled ones that aren't held out."""
    model = compression_quality.fit_compression_classifier(docs, labels.where(~held_out()))
    return compression_quality.score_quality(docs, model)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score and the decision that follows from it."""
    return scored_documents(_texts(spark, root), read_table(spark, root, "labels")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by the character models."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "ratio")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return sizes and digests of what was read."""
    paths = reply_trees.branches(reply_trees.threads(conversations))
    chats = reply_trees.format_branches(paths).withColumn("turns", reply_trees.read_turns(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: reply_trees.unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["size"].cast("int")))), "")
    return chats.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: counts by kind and all spans, with a digest of those found by pattern alone."""
    found = secret_scan.secrets_by_document(_texts(spark, root))
    base = F.filter("secrets", lambda s: s["kind"].isin(list(secret_scan.BASE_KINDS)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_texts(_texts(spark, root), rank_file()).select("doc_id", "ids")
    return byte_bpe.decode_ids(encoded, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items they come from."""
    marked = decontamination.benchmark_overlap(_texts(spark, root), read_table(spark, root, "benchmark"))
    items = F.array_distinct("matches.item")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.words"), F.lit(0)).cast("long").alias("longest_match"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one of them to keep."""
    return near_duplicates.near_duplicates(_texts(spark, root)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return graph_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, count=20)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is longer than a training sequence."""
    texts = _texts(spark, root).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    return token_counts.count_tokens(texts, vocabulary).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's proof that the dataset holds it, tested on copies of which a fifth are lower-cased."""
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(held_out(), merkle_manifest.row_digest(*fields, lower))
    rows = docs.select("doc_id", "source", merkle_manifest.row_digest(*fields, "text").alias("leaf"),
                       received.alias("received"))
    proved = merkle_manifest.manifest(rows).withColumn(
        "folded_root", merkle_manifest.folded(F.coalesce("received", "leaf")))
    return proved.select("doc_id", "leaf", "subroot", "root", merkle_manifest.siblings_digest().alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, with digests of the result and of its reversal."""
    cut = fill_in_middle.fill_in_middle(fill_in_middle.index_cuts(_texts(spark, root)), FILL_SEED)
    return cut.select(
        "doc_id", fill_in_middle.units(F.col("cuts")).alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))
