"""Quality rules whose limits adapt to each language and source.

Every document is measured once.  Quantile sketches of the measures are built
per language and source; as sketches merge, the same ones also describe whole
languages and the corpus, which stand in for groups too small to judge by.  A
document is dropped if a measure lies far outside the middle half of its group.
All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.texts import documents
from credence.session import stored

WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5
#: Groups of fewer documents are judged by their language, or the whole corpus.
LEAST_GROUP = 200
#: A measure may lie so many times the quartile range outside the quartiles.
REACH = 4.0
#: Measures and the least quartile range assumed for them, so that groups of
#: almost equal documents do not reject small differences.
MEASURES = {"symbol_share": 0.02, "word_length": 1.0, "duplicate_line_share": 0.1}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))

    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(at, start, lambda done, i: F.struct(
            (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"])

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows(words), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(positions(hashes)))))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, duplicate lines and repeated words per document.

    Words are separated by ASCII white space.  A missing text has none.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    counted = docs.select(
        "doc_id", "lang", "source",
        _let(words, lambda w: F.struct(F.size(w).alias("n_words"),
                                       _repeated_words(w).alias("n_repeat_words"))).alias("word"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))).alias("white"),
        F.length(text).alias("length"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        .alias("line"))
    whole = {name: F.col(column).cast("long") for name, column in {
        "n_words": "word.n_words", "n_symbols": "n_symbols", "n_lines": "line.n_lines",
        "n_dup_lines": "line.n_dup_lines", "n_repeat_words": "word.n_repeat_words"}.items()}
    return counted.select(
        "doc_id", "lang", "source", *(c.alias(name) for name, c in whole.items()),
        (F.col("length") - F.col("white")).cast("long").alias("word_chars"))


def _measures() -> dict[str, Column]:
    return {"symbol_share": F.try_divide("n_symbols", "word_chars"),
            "word_length": F.try_divide("word_chars", "n_words"),
            "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines")}


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure by lang and source."""
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(value.cast("double")).alias(name)
          for name, value in _measures().items()))

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(
            F.kll_merge_agg_double(name).alias(name) for name in MEASURES))

    def limits(sketches: DataFrame, *keys: str) -> DataFrame:
        def bounds(name: str, least: float) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            reach = REACH * F.greatest(high - low, F.lit(least))
            # A group without a single value of a measure sets no limit.
            return F.when(F.kll_sketch_get_n_double(name) > 0,
                          F.struct((low - reach).alias("low"), (high + reach).alias("high")))
        return sketches.select(*keys, "n", F.struct(*(
            bounds(name, least).alias(name) for name, least in MEASURES.items())).alias("limits"))

    own = limits(groups, "lang", "source")
    language = limits(merged("lang"), "lang").select(
        F.col("lang").alias("of"), F.col("n").alias("n_language"), F.col("limits").alias("by_language"))
    corpus = limits(merged()).select(F.col("limits").alias("overall"))
    return (own.join(language, F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(corpus)
            .select("lang", "source",
                    F.when(F.col("n") >= LEAST_GROUP, F.col("limits"))
                    .when(F.col("n_language") >= LEAST_GROUP, F.col("by_language"))
                    .otherwise(F.col("overall")).alias("limits")))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document.

    ``base_failed`` marks texts of under ten words and texts of which over a
    fifth is repeated.  ``kept`` is false for these and for documents outside
    the limits of their group.  Missing languages and sources are groups too.
    """
    measured = stored(measure_documents(docs), "measures")
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    outside = F.lit(False)
    for name, value in _measures().items():
        bound = F.col("limits")[name]
        outside = outside | F.coalesce((value < bound["low"]) | (value > bound["high"]), F.lit(False))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured
            .join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                  & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~outside).alias("kept")))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adaptive quality rules over all documents."""
    return apply_quality_rules(documents(spark, base_dir))
