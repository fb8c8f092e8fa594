"""Spelling variants, spot signatures and clusters against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from credence.llm import centroid_clusters, spelling, spot_signatures

#: Made up for the test: misspelt, repeated, joined and very long words.
TEXTS = (
    ["The government governs"] * 30 + ["goverment GOVERMENT govermnt"] * 2 + ["govermnt"] * 2
    + ["Übergang übergang Ubergang überrgang überrgang"] * 3 + [None, "", "?!", "abcdefg abcdefh"] * 2
    + ["aaaaaaaa aaaaaaaaa baaaaaaa"] * 2 + ["x" * 5000 + " " + "x" * 5001] * 2 + ["government's, government-owned"])


def expected_variants(texts, shortest, least, ratio):
    counts = Counter()
    for text in texts:
        counts.update("".join(c.lower() if c < "\x80" else c for c in run)
                      for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= ratio * counts[word]:
                form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("shortest, least, ratio", [(7, 2, 10), (1, 1, 2)])
def test_variants_match_a_search_of_all_pairs(spark, shortest, least, ratio):
    docs = spark.createDataFrame([(i, text, "w", 1) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, word string, n int")
    found = spelling.spelling_variants(docs, shortest, least, ratio).collect()
    assert len(found) == len({row["word"] for row in found})
    assert {tuple(row) for row in found} == expected_variants(TEXTS, shortest, least, ratio)


def test_no_documents_have_no_variants(spark):
    assert not spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_full_filters_only_let_more_words_through(spark, monkeypatch):
    draw = np.random.default_rng(1)
    words = pa.array(["".join(draw.choice(list("abcd"), 9)) for _ in range(500)]).unique()
    docs = spark.createDataFrame([(0, " ".join(words.to_pylist()))], "doc_id long, text string")
    wanted = expected_variants(words.to_pylist(), 7, 1, 10)
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 1)
    assert {tuple(row) for row in spelling.spelling_variants(docs, 7, 1).collect()} == wanted


def expected_chains(text, chain=2):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    common = [w in spot_signatures.COMMON_WORDS for w in words]
    content = [i for i, known in enumerate(common) if not known]
    found = {(words[i - 1] if i else "", *(words[j] for j in content[at:at + chain]))
             for at, i in enumerate(content) if not i or common[i - 1]}
    return found or ({text} if text else set())


def test_signatures_are_chains_after_common_words(spark):
    texts = ["The quick brown fox of the old farm.", "quick, brown -- fox!", "of the and", "", None, "***", "fox",
             "Zu der alten Mühle an dem Fluß\nund der Brücke", "the fox " * 20_000, "the fox", "  (the fox) "]
    rows = spot_signatures.add_signatures(
        spark.createDataFrame(list(enumerate(texts)), "signatures int, text string").withColumn("key", F.col("signatures")))
    sets = {row["key"]: row["signatures"] for row in rows.collect()}
    wanted = [expected_chains(text or "") for text in texts]
    assert [len(sets[i]) for i in range(len(texts))] == list(map(len, wanted))
    for i, a in enumerate(wanted):
        for j, b in enumerate(wanted):
            assert len(set(sets[i]) & set(sets[j])) == len(a & b), (texts[i], texts[j])


@pytest.mark.parametrize("least", [0.1, 0.8])
def test_likeness_is_jaccard_above_its_bound(spark, least):
    draw = np.random.default_rng(2)
    sets = [sorted(draw.choice(40, draw.integers(0, 40), replace=False).tolist()) for _ in range(60)] + [[], list(range(400))]
    pairs = [(i, j, a, b) for i, a in enumerate(sets) for j, b in enumerate(sets)]
    frame = spark.createDataFrame(pairs, "i int, j int, a array<long>, b array<long>")
    for row in frame.withColumn("likeness", spot_signatures.likeness("a", "b", least)).collect():
        a, b = set(row["a"]), set(row["b"])
        jaccard = len(a & b) / len(a | b) if a | b else 1.0
        assert row["likeness"] == pytest.approx(jaccard if jaccard >= least else 0.0)


def test_equal_sets_have_equal_fingerprints(spark):
    rows = spark.createDataFrame([([1, 2],), ([1, 2],), ([12],), ([],)], "s array<long>")
    prints = [row[0] for row in rows.select(spot_signatures.fingerprint("s")).collect()]
    assert prints[0] == prints[1] and len(set(prints)) == 3


def expected_clusters(values, count, rounds, first):
    centroids = values[first].copy()
    for left in range(rounds, -1, -1):
        distance = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for k in range(count if left else 0):
            if (nearest == k).any():
                centroids[k] = values[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, distance.min(axis=1), centroids


def test_clusters_match_numpy(spark):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(300, 4)) + 3 * draw.integers(0, 2, (300, 4))
    values[10:20] = values[0]
    bad = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4),
           (904, [float("-inf"), 0.0, 0.0, 0.0])]
    rows = spark.createDataFrame([*enumerate(values.tolist()), *bad], "vec_id long, embedding array<double>") \
                .withColumn("cluster", F.lit("x"))
    vectors = centroid_clusters.whole_vectors(rows, 4)
    first = [next(i for i, v in enumerate(np.floor(1024 * values).astype(int).tolist()) if v == centroid)
             for centroid in centroid_clusters.first_centroids(vectors, 5, 3)]
    members, centroids = centroid_clusters.cluster_vectors(rows, count=5, size=4)
    nearest, distance, wanted = expected_clusters(np.floor(1024 * values).astype(int), 5, 10, first)
    found = {row["vec_id"]: (row["cluster"], row["distance"]) for row in members.collect()}
    assert found == {i: (k, d) for i, (k, d) in enumerate(zip(nearest.tolist(), distance.tolist()))}
    assert centroids == wanted.tolist()


def test_few_vast_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    members, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame([], schema), size=2)
    assert not centroids and not members.collect()
    members, centroids = centroid_clusters.cluster_vectors(
        spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.5])], schema), size=2)
    assert len(centroids) == 2 and [row["distance"] for row in members.collect()] == [0, 0]
