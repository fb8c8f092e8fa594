"""Quality rules and the learned classifiers."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from credence.llm import labelled, quality_model, quality_rules, texts, toxicity_model


def expected_counts(text):
    words, seen, repeated, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0, set()
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 5))
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


def test_counts_equal_a_plain_restatement(spark):
    draw = random.Random(7)
    parts = ["a", "b", "é", "###", " ", "  ", "\n", "\t", "\x0b", " ", "<|>", " a b a b a b "]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(0, 60))), "en", "s") for i in range(600)]
    rows += [(700, None, None, None), (701, "", "en", None), (702, "a b " * 20_000, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for doc_id, text, *_ in rows:
        found, wanted = got[doc_id], expected_counts(text)
        assert tuple(found[n] for n in names) == wanted, text
        failed = wanted[0] < 10 or 100 * wanted[4] > 20 * wanted[0]
        assert found["base_failed"] == failed and not (failed and found["kept"])
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_limits_follow_the_group(spark):
    draw = random.Random(8)

    def text(marks):
        return " ".join(draw.choice(["alpha", "beta", "gamma"]) + str(draw.random())[2:7] + marks for _ in range(40))

    rows = [(i, text("#" if i % 2 else ""), "en", "code" if i % 2 else "prose") for i in range(1000)]
    rows += [(2000, text("###"), "en", "prose"), (2001, text("#"), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r["doc_id"] for r in quality_rules.apply_quality_rules(docs).where("NOT kept").collect()}
    assert dropped == {2000}


def test_quality_on_held_out_documents(spark, sf01):
    scored = quality_model.document_quality(spark, sf01)
    rows = scored.join(texts.labels(spark, sf01), "doc_id").where("held_out").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_rejected_documents_go_whole(spark, odd_dir):
    docs = texts.documents(spark, odd_dir).withColumn("score", F.lit("own"))
    model = quality_model.fit_quality_model(docs, texts.labels(spark, odd_dir))
    kept = quality_model.keep_good_documents(docs, model)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    assert kept.exceptAll(docs).count() == 0
    assert quality_model.keep_good_documents(docs.limit(0), model).count() == 0


def test_pairs_of_terms_are_learned():
    # Neither term is toxic alone: only a machine with pairs can tell.
    draw = random.Random(9)
    rows, labels = [], []
    for _ in range(3000):
        both = draw.random() < 0.3
        terms = {1, 2} if both else draw.choice([{1}, {2}, set()])
        rows.append(np.array(sorted(terms | {draw.randint(10, 40)}), np.int64))
        labels.append(float(both))
    model = toxicity_model.fit_terms(rows, np.array(labels, np.float32))
    one, two = model.terms[1], model.terms[2]
    assert model.bias + one[0] < 0 and model.bias + two[0] < 0
    assert model.bias + one[0] + two[0] + one[1:] @ two[1:] > 0


def test_toxicity_on_invented_insults(spark):
    # Made-up text; "blarg" stands for an insult.
    draw = random.Random(10)
    words = ["tree", "house", "river", "stone", "cloud", "bread", "light", "paper"]
    rows = [(i, " ".join(draw.choices(words, k=30) + (["Blarg!"] if i % 4 == 0 else [])), int(i % 4 == 0))
            for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)],
                                 "doc_id long, text string, toxic int")
    model = toxicity_model.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    scored = toxicity_model.score_documents(docs, model).join(docs, "doc_id")
    wrong = scored.where(labelled.held_out() & ((F.col("score") >= 0.5).cast("int") != F.col("toxic")))
    assert wrong.count() == 0 and scored.where("score IS NULL").count() == 0


def test_a_neutral_term_counts_beside_an_insult():
    # Term 2 is as common in toxic documents as in others, and term 1 is an
    # insult that is mostly harmless without it.
    draw = random.Random(11)
    rows, labels = [], []
    for i in range(6000):
        terms, toxic = [({1, 2}, 1), ({1}, i % 50 < 10), ({2}, 0), ({2}, 0), ({2}, 0), (set(), i % 5 < 2)][i % 6]
        rows.append(np.array(sorted(terms | {draw.randint(10, 40)}), np.int64))
        labels.append(float(toxic))
    target = np.array(labels, np.float32)
    assert abs(np.mean([t for r, t in zip(rows, labels) if 2 in r]) - target.mean()) < 0.03
    model = toxicity_model.fit_terms(rows, target)
    one, two = model.terms[1], model.terms[2]
    assert model.bias + one[0] < 0 < model.bias + one[0] + two[0] + one[1:] @ two[1:]
