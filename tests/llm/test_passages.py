"""Repeated bytes and words, near duplicates and benchmark passages, each against a brute-force version."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.llm import decontamination, near_duplicates, repeated_words, suffix_dedup
from airshed.llm.blocks import in_blocks

LAST = 2**63


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 1])
def test_bytes_of_earlier_documents_are_removed(docs, texts, no_docs, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    first = {}
    for i, text in texts:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], LAST), LAST if i is None else i)
    want = Counter()
    for i, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < (LAST if i is None else i):
                gone[k:k + 50] = [True] * 50
        want[i, len(data), bytes(b for b, g in zip(data, gone) if not g)] += 1
    got = suffix_dedup.repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in got)
    assert suffix_dedup.repeated_bytes(no_docs).count() == 0


def test_a_line_that_all_documents_share_is_compared_in_many_places(spark):
    # Made up for the test: each document has the same line between words of its own.
    line = " This notice stands in every single document of the whole collection, word for word. "
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(
        F.sha2(F.col("id").cast("string"), 256), F.lit(line), F.sha2((-1 - F.col("id")).cast("string"), 256))
        .alias("text"))
    sent = suffix_dedup.to_compare(*in_blocks(docs))
    most = sent.groupBy("bucket").agg((F.sum(F.length("docs")) / 8).alias("n")).agg(F.max("n")).first()[0]
    assert 0 < most < 3000
    whole = suffix_dedup.repeated_bytes(docs).where(F.col("kept").cast("string").contains(line)).collect()
    assert [r.doc_id for r in whole] == [0]


def test_windows_of_words_that_stand_twice_are_removed(docs, texts, no_docs):
    seen = Counter(tuple(w[k:k + 35]) for w in (words(t) for _, t in texts) for k in range(len(w) - 34))
    want = Counter()
    for i, text in texts:
        own = words(text)
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for j in range(35)}
        want[i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)] += 1
    assert Counter(tuple(r) for r in repeated_words.repeated_words(docs).collect()) == want
    assert repeated_words.repeated_words(no_docs).count() == 0


@pytest.mark.parametrize("percent", [80, 50])
def test_near_duplicates_share_a_component(spark, docs, texts, no_docs, percent):
    if percent == 50:
        # Made up for the test: versions that differ in ever more words.
        texts = texts + [(100 + n, " ".join(f"v{i if i % 97 > n else -i}" for i in range(600))) for n in range(0, 60, 4)]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = []
    for _, text in texts:
        own = words(lower(text))
        sets.append({tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = Counter()
    for (i, _), own, g in zip(texts, sets, group):
        ids = [j for (j, _), h in zip(texts, group) if h == g and j is not None]
        want[i, len(own), min(ids, default=None)] += 1
    got = near_duplicates.near_duplicates(docs, similarity=percent / 100).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    if percent == 50:
        return
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(docs, similarity=0.2)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({g for g in group})
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_unrelated_texts_with_one_id_or_none_are_all_kept(spark):
    # Made up for the test: ids that are missing or stand twice.
    rows = [(1, "the quick brown fox jumps"), (1, "an old grey ship sails home"), (None, "rain falls on the far hills"),
            (None, "nobody reads this long letter")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates.one_of_each(docs).collect())) == Counter(rows)


def longest_match(text, item):
    """The size of the longest run of words that both share, and where it first begins in the text."""
    found = []
    for start in range(len(text)):
        for place in range(len(item)):
            size = 0
            while start + size < len(text) and place + size < len(item) and text[start + size] == item[place + size]:
                size += 1
            found.append((-size, start))
    return -min(found)[0], min(found)[1]


def test_benchmark_windows_are_found(spark, docs, texts, no_docs):
    items = [(1, "BODY1 text1 body4 text2, body9 text3 body16 text4 body25 text5 body36"), (2, "one two"), (3, None),
             (4, ""), (None, "Étude word0"), (5, "nowhere to be found"),
             (6, "of text0 body0 " + " ".join(f"body{i * i % 97} text{i}" for i in range(20, 45)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        own = words(lower(text), pattern)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(item)
    want = Counter()
    for i, text in texts:
        own, hit, found = words(lower(text), pattern), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        want[i, len(own), len(hit), tuple(sorted(str(f) for f in found if f is not None))] += 1
    for block_chars in (10**6, 60):
        got = decontamination.benchmark_overlap(docs, benchmark, block_chars=block_chars).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(m.item for m in r.matches)) for r in got) == want
        for r in got:
            own = words(lower(r.text), pattern)
            for m in r.matches:
                item = words(lower(dict((str(i), t) for i, t in items)[m.item]), pattern)
                assert (m.words, m.start) == longest_match(own, item) and \
                    item[m.item_start:m.item_start + m.words] == own[m.start:m.start + m.words]
    clean = decontamination.remove_contaminated(docs.withColumn("matches", F.lit(1)), benchmark)
    assert clean.columns == [*docs.columns, "matches"] and clean.count() == sum(n for w, n in want.items() if not w[2])
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_overlap(no_docs, benchmark).count() == 0
