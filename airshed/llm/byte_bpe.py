"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

A long text is cut into chunks that overlap. Every chunk is pre-tokenised from its own start, wherever that falls.
Since a pre-token depends only on the text after its start, two neighbouring chunks agree from the first boundary that
both have in their overlap. The ids are stitched there.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that splits a text into pre-tokens for this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for the content of a rank file: one token in base64 and its rank on each line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _encode_chunk(encoder: tiktoken.Encoding, text: str, first: bool, last: bool, size: int,
                  overlap: int) -> tuple[list[int], list[int], list[int]]:
    """Ids of a chunk, and the pre-token boundaries inside its two overlaps with the number of ids before each."""
    ids, ends, places = [], [0], [0]
    begin = 0
    for token in regex.finditer(SPLIT_PATTERN, text):
        end = token.end()
        if end < len(text) and ((not first and end <= overlap) or (not last and end >= size)):
            # White space is split by what follows it, so a pre-token of it that ends here is encoded alone.
            alone = token.start() if token[0].isspace() else end
            ids += encoder.encode_ordinary(text[begin:alone]) + encoder.encode_ordinary(text[alone:end])
            ends.append(end)
            places.append(len(ids))
            begin = end
    if begin < len(text):
        ids += encoder.encode_ordinary(text[begin:])
    return ids, ends, places


def stitch(encoder: tiktoken.Encoding, chunks: list[tuple[list[int], list[int], list[int]]], size: int) -> list[int]:
    """Join the ids of consecutive chunks where their boundaries meet.

    If two chunks share no boundary in their overlap, as in a very long run of one character, the text is put together
    from the decoded ids and encoded whole.
    """
    cuts = []
    for (_, ends, places), (_, next_ends, next_places) in zip(chunks, chunks[1:]):
        after = dict(zip(next_ends, next_places))
        cut = next(((p, after[e - size]) for e, p in zip(ends, places) if e >= size and e - size in after), None)
        if cut is None:
            texts = [encoder.decode_bytes(ids).decode() for ids, _, _ in chunks]
            return encoder.encode_ordinary("".join(t[:size] for t in texts[:-1]) + texts[-1])
        cuts.append(cut)
    begins, stops = [0, *(c[1] for c in cuts)], [*(c[0] for c in cuts), None]
    return [i for (ids, _, _), a, b in zip(chunks, begins, stops) for i in ids[a:b]]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, without special tokens.

    Texts of up to ``chunk_chars`` characters are encoded where they lie. The chunks of longer ones are dealt out to
    all tasks and stitched afterwards. Null and empty texts have no ids. Repeated rows are encoded alike; other columns
    stay, except that ``ids`` is replaced. ``rank_file`` is read once, on Spark's driver.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("ids")
    long = F.coalesce(F.length(text_col), F.lit(0)) > chunk_chars
    schema = docs.withColumn("ids", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [encoding(ranks.value).encode_ordinary(t or "") for t in part.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "ids"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends, places = _encode_chunk(encoding(ranks.value), row["chunk"], row["n"] == 0, row["last"],
                                                  chunk_chars, overlap_chars)
                yield pa.RecordBatch.from_pylist([{"key": row["key"], "n": row["n"], "ids": ids, "ends": ends,
                                                   "places": places}], schema=chunk_schema)

    def join_chunks(rows: pa.Table) -> pa.Table:
        found = sorted(rows.to_pylist(), key=lambda r: r["n"])
        ids = stitch(encoding(ranks.value), [(r["ids"], r["ends"], r["places"]) for r in found], chunk_chars)
        return pa.table({"key": [found[0]["key"]], "ids": pa.array([ids], pa.list_(pa.int32()))})

    chunk_schema = pa.schema({"key": pa.string(), "n": pa.int32(), "ids": pa.list_(pa.int32()),
                              "ends": pa.list_(pa.int32()), "places": pa.list_(pa.int32())})
    key = F.sha2(F.col(text_col).cast("binary"), 256)
    chunks = (docs.where(long).select(key.alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
              .select("key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars)
                                                            .cast("int"))).alias("n"))
              .select("key", "n", F.substring("text", F.col("n") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars))
                      .alias("chunk"), ((F.col("n") + 1) * chunk_chars >= F.length("text")).alias("last")))
    encoded = (chunks.repartition("key", "n")
               .mapInArrow(encode_chunks, "key string, n int, ids array<int>, ends array<int>, places array<int>")
               .groupBy("key").applyInArrow(join_chunks, "key string, ids array<int>"))
    stitched = docs.where(long).withColumn("_key", key).join(encoded.withColumnRenamed("key", "_key"), "_key") \
        .select(*docs.columns, "ids")
    return docs.where(~long).mapInArrow(encode, schema).unionByName(stitched)


def decode_ids(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, back to back. Null ids give no bytes."""
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [encoding(ranks.value).decode_bytes(i or []) for i in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)
