"""Token counts, proofs of a dataset's content and fill-in-the-middle texts, each against a plain computation."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import fill_in_middle, jobs, merkle_manifest, token_counts


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    """A folder with a documents table: many sources, one of them large, one of one row, one without a name."""
    rows = [(i, t, "en", "most", len(t or "")) for i, t in texts]
    rows += [(100 + i, f"Row {i} <P> of\tmany  " if i % 9 == 0 else f" Row {i} of many, it's {i}\n", None, "most", i)
             for i in range(300)]
    rows += [(1000 + i, f"Text {i}", "de", f"source{i % 20}", None) for i in range(37)]
    rows += [(2000, "ALONE", "fr", "Étude", 5), (2001, "none", "fr", None, 4), (2002, "<|endoftext|> OK'S", "fr", None, 4)]
    folder = tmp_path_factory.mktemp("tables")
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(5).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def rows_of(spark, root):
    return [r.asDict() for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def test_counts_equal_those_of_the_tokenizer(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))
    want = Counter()
    for row in rows_of(spark, root):
        text = row["text"] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        want[row["doc_id"], len(text.encode()), n, n > 2048] += 1
    assert Counter(map(tuple, jobs.document_token_counts(spark, root).collect())) == want


def test_odd_words_and_characters_are_counted_like_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY)
    with open(path, "rb") as file:
        content = file.read()
    draw = np.random.default_rng(5)
    letters = list("aabcdeinthoszé'! 1ΣİǺ <|>")
    texts = ["".join(draw.choice(letters, draw.integers(0, 300))) for _ in range(400)]
    texts += ["".join(draw.choice(list("ab"), n)) for n in (63, 64, 65, 1000, 5000)]
    texts += ["a" * 4000, "'s's 're 'v 'll've ''s !'s", "x<|endoftext|><|startoftext|>y <|ENDOFTEXT|>", "\x1ca\x85b", ""]
    texts += [f"a{chr(i)}b {chr(i)}" for i in range(1, 0x2fff)]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for size in (token_counts.SLICE_CHARS, 50):
        assert token_counts.count_batch(texts, content, size).tolist() == want


def test_another_kind_of_tokenizer_is_refused(docs):
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def grown(nodes):
    """The root of a list of digests, and for each of them the siblings on its way there."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, members in enumerate(owners):
            run = i // 16 * 16
            for leaf in members:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
        owners = [sum(owners[i:i + 16], []) for i in runs]
        nodes = [digest("".join(nodes[i:i + 16])) for i in runs]
    return nodes[0], paths


def test_proofs_lead_to_the_root_of_unchanged_rows_only(spark, root):
    def leaf(row, text):
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = defaultdict(list)
    for row in rows_of(spark, root):
        lower = row["text"] and re.sub("[A-Z]", lambda m: m[0].lower(), row["text"])
        changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        own = leaf(row, row["text"])
        key = row["doc_id"] is not None, row["doc_id"] or 0, own
        sources[row["source"]].append((key, row["doc_id"], own, leaf(row, lower) if changed else own))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([r[2] for r in sorted(sources[s])]) for s in order}
    top, above = grown([trees[s][0] for s in order])
    want = Counter()
    for s, upper in zip(order, above):
        for (_, doc, own, received), path in zip(sorted(sources[s]), trees[s][1]):
            node = received
            for before, after in path + upper:
                node = digest(before + node + after)
            want[doc, own, trees[s][0], top, digest("".join(b + a for b, a in path + upper)), node, node == top] += 1
    got = Counter(map(tuple, jobs.dataset_proofs(spark, root).collect()))
    assert got == want and {True, False} == {r[-1] for r in got}


@pytest.mark.parametrize("rows", [0, 1])
def test_smallest_datasets_have_proofs(spark, rows):
    table = spark.range(rows).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("ab").alias("leaf"),
                                     F.lit(1).alias("path"), F.lit(2).alias("place"))
    proved = merkle_manifest.manifest(table).collect()
    assert [(r.doc_id, r.place, r.subroot, r.root, r.path) for r in proved] == [(0, 2, "ab", "ab", [])] * rows


def test_documents_are_cut_and_restored(spark, root):
    want = Counter()
    for row in rows_of(spark, root):
        text = row["text"] or ""
        found = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = digest(f"42:{'' if row['doc_id'] is None else row['doc_id']}")
        a, b, c, d = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
        a, b = sorted((a % (len(found) + 1), b % (len(found) + 1)))
        start, middle, end = "".join(found[:a]), "".join(found[a:b]), "".join(found[b:])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
            form, sizes, out = "plain", (None, None), text
        elif d % 100 < 80:
            form, sizes, out = "spm", (len(start), len(middle)), f"<S>{end}<P>{start}<M>{middle}"
        else:
            form, sizes, out = "psm", (len(start), len(middle)), f"<P>{start}<S>{end}<M>{middle}"
        want[row["doc_id"], len(found), form, *sizes, digest(out), digest(text)] += 1
    got = Counter(map(tuple, jobs.fill_in_middle_digests(spark, root).collect()))
    assert got == want and {"plain", "psm", "spm"} == {r[2] for r in got}


@pytest.mark.parametrize("error", [0, 3, 127])
def test_every_cut_is_found_by_its_number(spark, error):
    draw = np.random.default_rng(1)
    texts = [" ".join("é" * n for n in draw.integers(1, most, 400)) for most in (3, 40, 900)] + ["", None, " ", " a b "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    indexed = fill_in_middle.index_cuts(docs, error=error)
    numbers = F.sequence(F.lit(0).cast("long"), fill_in_middle.units(F.col("cuts")))
    found = indexed.select("doc_id", F.posexplode(numbers).alias("number", "n"), "cuts").select(
        "doc_id", "n", fill_in_middle.place_of(F.col("cuts"), F.col("n")).alias("place"))
    want = {(i, n, place) for i, text in enumerate(texts) for n, place in enumerate(
        [0] + [m.end() for m in re.finditer(r"\s*\S+|\s+", text or "")])}
    assert {tuple(r) for r in found.collect()} == want


def test_marks_that_cannot_be_told_apart_are_refused(docs):
    indexed = fill_in_middle.index_cuts(docs)
    for marks in (("<P>", "<P>", "<M>"), ("<a", "a>", "<M>"), ("", "b", "c"), ("abc", "b", "d")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(indexed, 1, marks=marks)


def test_empty_tables_and_clashing_names(spark, no_docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY)
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0
    assert fill_in_middle.fill_in_middle(fill_in_middle.index_cuts(no_docs), 1).count() == 0
    names = ["n_tokens", "cuts", "form", "output", "prefix_chars", "words", "rest"]
    odd = spark.createDataFrame([(1, "some text")], "doc_id long, text string").withColumns({n: F.lit(n) for n in names})
    assert token_counts.count_tokens(odd, vocabulary).first().n_tokens == 2
    row = fill_in_middle.fill_in_middle(fill_in_middle.index_cuts(odd), 1, rate=1.0).first()
    assert (row.words, row.rest, row.n_tokens) == ("words", "rest", "n_tokens") and row.form != "plain"
