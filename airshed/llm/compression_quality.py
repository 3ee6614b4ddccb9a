"""A quality classifier that asks which kind of text compresses a document better.

Two compression dictionaries are built from good and from bad labelled texts. Junk that resembles the bad examples is
smaller under the bad dictionary. The difference of the compressed sizes, normalised by the length and by how far the
text compresses at all, becomes a probability by logistic calibration on labelled texts. Those in the dictionaries are
among them, since they and their copies are scored too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of the fitting sample: labelled rows, and characters taken of each from a place that its hash chooses.
SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 3_000
DICTIONARY_TEXTS = 200
DICTIONARY_SHARE = 1_000
SLICE_BYTES = 512
LEVEL = 3


class _Sizes:
    """Compressed sizes of a text under both dictionaries, slice by slice, so that each slice meets a fresh dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                             write_dict_id=False))

    def features(self, text: str) -> list[float]:
        """The normalised difference, the compressibility that it is judged against, and their products."""
        data = text.encode()
        good, bad = (sum(len(c.compress(data[i:i + SLICE_BYTES])) for i in range(0, len(data), SLICE_BYTES))
                     for c in self.compressors)
        n, both = max(1, len(data)), max(1, good + bad)
        by_length, size, by_size, short = (bad - good) / n, both / n, (bad - good) / both, n ** -0.5
        return [by_length, size, by_size, short, by_length ** 2, size ** 2, by_size ** 2, by_length * size,
                by_length * short, size * short]


@dataclass
class CompressionClassifier:
    good: bytes
    bad: bytes
    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from a text (null reads as empty) to its probability of being good."""
        sizes = _Sizes(self.good, self.bad)
        return lambda text: float(_sigmoid(sizes.features(text or "") @ self.weights + self.intercept))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dictionary(texts: list[str]) -> bytes:
    return b"\n".join(t.encode()[:DICTIONARY_SHARE] for t in texts) or b"\n" * 8


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method, halving each step until it lowers the loss."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    rows, ridge = np.c_[(x - mean) / scale, np.ones(len(x))], 0.1
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (rows @ w)).sum() + ridge / 2 * w @ w
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = _sigmoid(rows @ weights)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)),
                               rows.T @ (y - p) - ridge * weights)
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step = step / 2
        weights = weights + step
    return weights[:-1] / scale, float(weights[-1] - (weights[:-1] * mean / scale).sum())


def fit_compression_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                               sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS
                               ) -> CompressionClassifier:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and a label of 1 for good and 0 for bad; rows where either is null are left out. Only
    texts reach the model. Up to 200 texts of each label fill the dictionaries, and all calibrate. Without any labelled
    text every score is 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
              .select("doc_id", F.col(label_col).alias("_label"), F.xxhash64("doc_id").alias("_order"))
              .orderBy("_order", "_label").limit(sample_rows))
    start = F.pmod("_order", F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    rows = (docs.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(chosen), "doc_id")
            .select("_order", "_label", F.substring("text", start, F.lit(sample_chars)).alias("text"))
            .orderBy("_order", "_label", "text").limit(sample_rows).collect())
    by_label = [[r.text for r in rows if r._label == label] for label in (1, 0)]
    parts = [min(DICTIONARY_TEXTS, len(texts) // 2) for texts in by_label]
    good, bad = (_dictionary(texts[:n]) for texts, n in zip(by_label, parts))
    sizes = _Sizes(good, bad)
    rest = [(sizes.features(text), label) for texts, n, label in zip(by_label, parts, (1, 0)) for text in texts]
    if not rest:
        return CompressionClassifier(good, bad, np.zeros(10), 0.0)
    x, y = zip(*rest)
    return CompressionClassifier(good, bad, *_calibrate(np.array(x), np.array(y, float)))


def score_quality(docs: DataFrame, model: CompressionClassifier, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that each whole text is good, replacing a column of that name.

    Null and empty texts get the score of a text of no length. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def score(batches):
        of = shared.value.scorer()
        for batch in batches:
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                scores = [of(t) for t in part.column(text_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
