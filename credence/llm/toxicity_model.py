"""Toxicity from a factorization machine over hashed terms.

A document's score adds a weight for each of its terms and, for each pair of
them, the product of their learned factors.  Pairs let a term count for more
beside another, such as an insult beside the mention of a group, which sums of
single weights miss.  The model is learned on a bounded sample of labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.hashed_terms import Characters, alphanumeric
from credence.llm.labelled import held_out, labelled_sample
from credence.llm.texts import documents, labels, map_texts, slices

BITS = 18
FACTORS = 4
#: Labelled documents that a model is fitted on, at most (about).
SAMPLE_ROWS = 12_000
#: Terms in fewer documents of the sample carry no weight.
LEAST_DOCUMENTS = 4
#: A term takes part if its count in toxic documents is so many standard
#: deviations from what chance would give, among all documents or among those
#: with a term that takes part.
DEVIATIONS = 4
#: Beside another term, chance must give so many documents of either class.
LEAST_EXPECTED = 5
THRESHOLD = 0.5
#: Documents in one step of the descent.
BATCH = 64
#: Texts are hashed in groups of about so many bytes.
GROUP_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Bias, and one row for each bucket: its weight, then its factors."""

    bias: float
    terms: np.ndarray


def distinct_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each distinct term, in the order of texts."""
    characters = Characters([text.lower() for text in texts], alphanumeric)
    begin, end = characters.words()
    both = np.unique(characters.text_of(begin) << BITS | characters.hashed(begin, end, BITS))
    return both >> BITS, both & (1 << BITS) - 1


def fit_toxicity_model(docs: DataFrame, labelled: DataFrame, label: str = "toxic",
                       sample_rows: int = SAMPLE_ROWS, **descent) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents, none held out."""
    def run(batches):
        for batch in slices(batches, limit=GROUP_BYTES):
            text, term = distinct_terms(batch.column("text").to_pylist())
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(ends, term.astype(np.int32))],
                ["label", "term"])

    sample = labelled_sample(docs, labelled, label, sample_rows).mapInArrow(
        run, "label int, term array<int>").toArrow()
    return fit_terms([np.asarray(terms.values) for terms in sample["term"]],
                     sample["label"].to_numpy().astype(np.float32), **descent)


def _stands_out(used: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    return np.abs(toxic - used * share) > DEVIATIONS * np.sqrt(np.maximum(used, 1) * share * (1 - share))


def _beside(rows: list[np.ndarray], target: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Terms that stand out among the documents of some active term."""
    taking = np.zeros(1 << BITS, bool)
    taking[active] = True
    holders: dict[int, list[int]] = {}
    for row, terms in enumerate(rows):
        for term in terms[taking[terms]].tolist():
            holders.setdefault(term, []).append(row)
    found = np.zeros(1 << BITS, bool)
    for held in holders.values():
        share = float(target[held].mean())
        if len(held) * min(share, 1 - share) < LEAST_EXPECTED:
            continue
        used, toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
        for row in held:
            used[rows[row]] += 1
            toxic[rows[row]] += target[row]
        found |= (used * min(share, 1 - share) >= LEAST_EXPECTED) & _stands_out(used, toxic, share)
    return np.flatnonzero(found)


def fit_terms(rows: list[np.ndarray], target: np.ndarray, steps: int = 1500, rate: float = 0.1,
              shrink: float = 1e-4, seed: int = 5) -> ToxicityModel:
    """Stochastic gradient descent over documents given as distinct buckets.

    Only terms that are clearly more or less common in one class take part, be
    it only beside another such term: a word that is neutral alone may turn an
    insult into an attack.
    """
    share = min(max(float(target.mean()) if len(target) else 0.5, 1e-3), 1 - 1e-3)
    used, toxic = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for terms, label in zip(rows, target):
        used[terms] += 1
        toxic[terms] += label
    active = np.flatnonzero((used >= LEAST_DOCUMENTS) & _stands_out(used, toxic, share))
    active = np.union1d(active, _beside(rows, target, active))
    place = np.full(1 << BITS, -1)
    place[active] = np.arange(len(active))
    rows = [place[terms][place[terms] >= 0] for terms in rows]
    # Rows arrive in no fixed order; sorting makes the fit repeatable.
    order = np.array(sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes())), np.int64)

    draw = np.random.default_rng(seed)
    model = np.zeros((len(active), 1 + FACTORS), np.float32)
    model[:, 1:] = draw.normal(0, 0.01, (len(active), FACTORS))
    squares = np.full_like(model, 1e-4)
    bias = float(np.log(share / (1 - share)))
    queue = np.zeros(0, np.int64)
    for _ in range(steps if len(order) and len(active) else 0):
        if len(queue) < BATCH:
            queue = np.concatenate([queue, draw.permutation(order)])
        chosen, queue = queue[:BATCH], queue[BATCH:]
        terms, place = np.unique(np.concatenate([rows[i] for i in chosen]), return_inverse=True)
        present = np.zeros((len(chosen), len(terms)), np.float32)
        present[np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen]), place] = 1
        here = model[terms]
        total = present @ here
        margin = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1)
                                             - present @ (here[:, 1:] ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target[chosen]) / len(chosen)
        slope = np.empty_like(here)
        slope[:, 0] = error @ present
        slope[:, 1:] = present.T @ (error[:, None] * total[:, 1:]) - slope[:, :1] * here[:, 1:]
        slope += shrink * here
        squares[terms] += slope ** 2
        model[terms] -= rate * slope / np.sqrt(squares[terms])
    full = np.zeros((1 << BITS, 1 + FACTORS), np.float32)
    full[active] = model
    return ToxicityModel(bias, full)


def score_texts(texts: list[str], model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; without terms it is the bias only."""
    text, term = distinct_terms(texts)
    here = model.terms[term]
    single = np.bincount(text, here[:, 0], len(texts))
    pairs = np.zeros(len(texts))
    for factor in here[:, 1:].T:
        pairs += np.bincount(text, factor, len(texts)) ** 2 - np.bincount(text, factor ** 2, len(texts))
    return 1 / (1 + np.exp(-np.clip(model.bias + single + pairs / 2, -500, 500)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of each document; a missing text is scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        return {"score": np.concatenate([score_texts(part.column("text").to_pylist(), shared.value)
                                         for part in slices([batch], limit=GROUP_BYTES)])}

    return map_texts(docs, work, "score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document by a model fitted on the labels."""
    docs = documents(spark, base_dir)
    scored = score_documents(docs, fit_toxicity_model(docs, labels(spark, base_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
