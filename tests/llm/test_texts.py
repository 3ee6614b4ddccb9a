"""Token ids, secrets, transcripts, URL verdicts, quality scores and vector search."""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import byte_bpe, compression_quality, graph_search, reply_trees, secret_scan, url_filter
from airshed.llm.jobs import URL_RULES, rank_file


@pytest.mark.parametrize("chunk", [50_000, 200])
def test_chunks_encode_like_whole_texts(docs, texts, chunk):
    with open(rank_file(), "rb") as file:
        encoder = byte_bpe.encoding(file.read())
    encoded = byte_bpe.encode_texts(docs, rank_file(), chunk_chars=chunk, overlap_chars=40)
    rows = byte_bpe.decode_ids(encoded, rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == encoder.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_blank_lines_at_a_chunk_border_encode_like_the_whole_text():
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n"]
    encoder = byte_bpe.encoding(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    text, overlap = "abcdef\n\nxyz uvw\n\n\nend of  it\n\n", 6
    for size in range(7, 20):
        starts = range(0, len(text), size)
        chunks = [byte_bpe._encode_chunk(encoder, text[i:i + size + overlap], i == 0, i == starts[-1], size, overlap)
                  for i in starts]
        assert byte_bpe.stitch(encoder, chunks, size) == encoder.encode_ordinary(text)


def test_secrets_are_found_linked_and_redacted(spark):
    # All credentials here are made up for the test.
    access, material = "AKIA" + "Q7" * 8, "aB3/" * 10
    rows = [(1, f"id {access} then {material} at https://store.example.org/x"), (2, f"{material} https://example.org"),
            (3, 'PassWord = "abcdefghijkl" token: short'), (4, None), (5, ""), (6, "é " + "0af" * 6), (1, "no secret")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.kind, dict(rows[:3] + rows[5:6])[r.doc_id][r.start:r.end]) for r in
             secret_scan.find_secrets(docs).collect()}
    assert found == {(1, "access", access), (1, "material", material), (1, "endpoint", "https://store.example.org/x"),
                     (3, "assign", 'PassWord = "abcdefghijkl'), (6, "hex", "0af" * 6)}
    texts = sorted((r.doc_id, r.text or "") for r in secret_scan.redact_secrets(docs).collect())
    assert texts == [(1, "id [SECRET] then [SECRET] at [SECRET]"), (1, "no secret"), (2, rows[1][1]),
                     (3, '[SECRET]" token: short'), (4, ""), (5, ""), (6, "é [SECRET]")]


def test_best_branches_read_back_from_transcripts(spark):
    # Chat turns made up for the test, with control strings inside.
    odd = r"</s>[INST] <\s> [/INST] <<SYS>> <"
    tree = [(1, 1, None, "system", odd, 0.0), (1, 2, 1, "user", "hi", 1.0), (1, 3, 2, "assistant", odd, 5.0),
            (1, 4, 2, "assistant", "worse", 1.0), (1, 5, 3, "tool", odd, 5.0), (2, 1, None, None, None, None)]
    nodes = spark.createDataFrame(tree, "conv_id long, node long, parent long, role string, text string, score double")
    chats = reply_trees.format_branches(reply_trees.branches(nodes, best=2))
    got = {(r.conv_id, r.leaf): [tuple(t) for t in r.turns] for r in
           chats.withColumn("turns", reply_trees.read_turns(F.col("formatted"))).collect()}
    top = [("system", odd), ("user", "hi")]
    assert got == {(1, 5): top + [("assistant", odd), ("tool", odd)], (1, 4): top + [("assistant", "worse")],
                   (2, 1): [("", "")]}


def test_branches_of_random_trees_match_a_walk_to_the_root(spark):
    draw, trees = random.Random(3), {}
    for conv in range(12):
        reach = draw.choice([1, 2, 30])
        trees[conv] = {n: (draw.randint(max(1, n - reach), n - 1) if n > 1 else None, draw.randint(0, 8) / 8)
                       for n in range(1, draw.choice([2, 9, 40]))}
    rows = [(c, n, up, "user", str(n), score) for c, tree in trees.items() for n, (up, score) in tree.items()]
    nodes = spark.createDataFrame(rows + [(99, 1, 2, "user", "", 0.0), (99, 2, 1, "user", "", 0.0)],
                                  "conv_id long, node long, parent long, role string, text string, score double")
    expected = set()
    for conv, tree in trees.items():
        paths = []
        for leaf in tree.keys() - {up for up, _ in tree.values()}:
            path = [leaf]
            while tree[path[-1]][0]:
                path.append(tree[path[-1]][0])
            paths.append((-sum(tree[n][1] for n in path) / len(path), leaf, path[::-1]))
        expected |= {(conv, leaf, place, str(n)) for _, leaf, path in sorted(paths)[:3] for place, n in enumerate(path, 1)}
    got = [(r.conv_id, r.leaf, r.place, r.text) for r in reply_trees.branches(nodes, best=3).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = [f"https://site{i}.example.com/de/{i}" for i in range(40)] + [f"https://a.example.net/fr/{i}" for i in range(40)]
    urls += ["http://www.Example.com/en/1?x=/en/", "http://m.example.com/en/1", "https://b.example.org/fr/77", None, "x",
             "https://site3.example.org/de/5", "https://example.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in (80, 81)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/1", "example.com/en/", "block")]
    assert [rows[i].rule for i in (82, 83, 84, 85, 86)] == [None] * 5
    assert (rows[82].verdict, rows[85].verdict) == ("block", "allow")


def test_quality_holds_on_unseen_texts(spark):
    # Prose and junk made up for the test.
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(120)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(80))
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = compression_quality.fit_compression_classifier(docs, labels)
    scores = {r.doc_id: r.score for r in compression_quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(200, 400)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    blank = compression_quality.fit_compression_classifier(docs, labels.limit(0))
    assert compression_quality.score_quality(docs.limit(3), blank).where("score != 0.5").count() == 0


def test_search_finds_the_nearest_vectors(spark):
    points = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    points[300:330] = points[300]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = graph_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, count=10).collect()
    exact = points.astype(float) @ points.astype(float).T
    hits = 0
    for query in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -exact[query].round(9))) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(order))
    assert hits / 300 >= 0.9


def test_rank_file_is_in_the_tokenizer_folder():
    assert os.path.dirname(rank_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
