"""Document quality from learned vectors of words and character n-grams.

Each word and each n-gram of three to five characters is hashed to a vector;
so is the mark of a word that repeats the one before it.
The vectors of a document are averaged and a softmax layer turns the average
into class probabilities.  Vectors and layer are learned together by stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.hashed_terms import Characters, visible
from credence.llm.labelled import held_out, labelled_sample
from credence.llm.texts import documents, labels, map_texts, slices

BITS = 16
GRAMS = (3, 4, 5)
#: Bucket of the mark that a word repeats the one before it.
AGAIN = 0
#: Labelled documents that a model is fitted on, at most (about).
SAMPLE_ROWS = 4000
THRESHOLD = 0.3
#: Documents in one step of the descent.
BATCH = 32
#: Texts are hashed in groups of about so many bytes.
GROUP_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` of the buckets, and the softmax layer's weights and bias."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """How much each bucket speaks for class 1 against class 0.

        Averaging and the layer are linear, so the layer may come first.
        """
        outputs = self.vectors @ self.weights
        return outputs[:, 1] - outputs[:, 0], float(self.bias[1] - self.bias[0])


def _features(texts: list[str]):
    """Bucket and text of every word and n-gram, by kind."""
    characters = Characters(texts, visible)
    for begin, end in (characters.words(), *(characters.grams(n) for n in GRAMS)):
        yield characters.hashed(begin, end, BITS), characters.text_of(begin)
    begin, end = characters.words()
    word, text = characters.hashed(begin, end, 31), characters.text_of(begin)
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    yield np.full(again.sum(), AGAIN), text[1:][again]


def _shares(texts: list[str]) -> np.ndarray:
    """One row of bucket shares for each text."""
    counts = np.zeros(len(texts) << BITS, np.float32)
    for bucket, text in _features(texts):
        counts += np.bincount((text << BITS) + bucket, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def fit_quality_model(docs: DataFrame, labelled: DataFrame, label: str = "quality",
                      sample_rows: int = SAMPLE_ROWS, size: int = 8, steps: int = 600,
                      rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Learn from about ``sample_rows`` labelled documents, none held out."""
    def run(batches):
        for batch in slices(batches, limit=GROUP_BYTES):
            for row, target in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                share = _shares([row])[0]
                bucket = np.flatnonzero(share)
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([target], pa.int32()),
                    "bucket": pa.array([bucket.astype(np.int32)], pa.list_(pa.int32())),
                    "share": pa.array([share[bucket]], pa.list_(pa.float32()))})

    sample = labelled_sample(docs, labelled, label, sample_rows).mapInArrow(
        run, "label int, bucket array<int>, share array<float>").toArrow()
    target = sample["label"].to_numpy()
    rows = [(np.asarray(b.values), np.asarray(s.values))
            for b, s in zip(sample["bucket"], sample["share"])]

    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    weights, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    # Rows arrive in no fixed order; sorting makes the fit repeatable.
    order = np.array(sorted(range(len(rows)), key=lambda i: (len(rows[i][0]), rows[i][0].tobytes())),
                     np.int64)
    queue = np.zeros(0, np.int64)
    for done in range(steps if len(order) else 0):
        step = rate * (1 - done / steps)
        if len(queue) < BATCH:
            queue = np.concatenate([queue, draw.permutation(order)])
        chosen, queue = queue[:BATCH], queue[BATCH:]
        shares = np.zeros((len(chosen), 1 << BITS), np.float32)
        for line, i in enumerate(chosen):
            shares[line, rows[i][0]] = rows[i][1]
        hidden = shares @ vectors
        output = hidden @ weights + bias
        output = np.exp(output - output.max(axis=1, keepdims=True))
        error = output / output.sum(axis=1, keepdims=True)
        error[np.arange(len(chosen)), target[chosen]] -= 1
        error /= len(chosen)
        back = shares.T @ (error @ weights.T)
        weights -= 0.05 * step * hidden.T @ error
        bias -= 0.05 * step * error.sum(axis=0)
        vectors -= step * back
    return QualityModel(vectors, weights, bias)


def score_texts(texts: list[str], margin: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text; one without words has the bias only."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for bucket, text in _features(texts):
        total += np.bincount(text, margin[bucket], len(texts))
        count += np.bincount(text, minlength=len(texts))
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))


def _score_column(column: pa.Array, margin: np.ndarray, bias: float) -> np.ndarray:
    named = pa.RecordBatch.from_arrays([column.fill_null("")], ["text"])
    return np.concatenate([score_texts(part.column("text").to_pylist(), margin, bias)
                           for part in slices([named], limit=GROUP_BYTES)])


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores at least ``threshold``, unchanged.

    A missing text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.margins())
    place = docs.columns.index("text")

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(_score_column(batch.column(place), *shared.value) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labels."""
    docs = documents(spark, base_dir)
    model = fit_quality_model(docs, labels(spark, base_dir))
    shared = spark.sparkContext.broadcast(model.margins())
    scored = map_texts(docs, lambda batch: {"score": _score_column(batch.column("text"), *shared.value)},
                       "score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
