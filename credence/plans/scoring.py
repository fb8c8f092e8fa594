"""Applicant-table encodings and checks against the label: quantile bins,
smoothed event-rate scores, information value, monotone bins, category risk
groups, imputation and scaling, single-feature Gini, class weights and
stratified folds."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.operators import binning
from credence.operators.clean import numeric_columns, string_columns
from credence.operators.ranking import running_sums
from credence.sources.tables import read_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def _train(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "application_train")


def _labelled(spark, base_dir) -> DataFrame:
    return _train(spark, base_dir).where(F.col(LABEL).isNotNull())


def feature_columns(df: DataFrame):
    return numeric_columns(df, exclude=(KEY, LABEL)), string_columns(df)


def quantile_bin_edges(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """Equal-frequency bins of each numeric applicant column with their
    training row counts."""
    train = _train(spark, base_dir)
    nums, _ = feature_columns(train)
    long = binning.long_numeric(train, nums)
    edges = binning.quantile_edges(long, q)
    return binning.binned_counts(long, edges).select("feature", "bin_index", "lower", "upper", "rows")


# Smoothing of the base rate and the guard added to event counts and rows.
WOE_SMOOTHING = 0.5
WOE_EPSILON = 1e-10


def fit_event_rate_scores(train: DataFrame, q: int = 10):
    """Fit the smoothed event-rate score per category and per quantile bin.

    Returns (score table, numeric bin table).  Missing numbers are first
    filled with the column maximum + 1, so they bin with the largest values
    (or above them); missing strings form the category 'Missing', which is
    always present.
    """
    labelled = train.where(F.col(LABEL).isNotNull())
    nums, strs = feature_columns(labelled)
    p = labelled.agg(F.avg(LABEL)).first()[0]
    long = binning.long_numeric(labelled, nums, ids=[LABEL])
    fill = long.groupBy("feature").agg((F.max("x") + 1).alias("fill"))
    filled = long.join(F.broadcast(fill), "feature").withColumn("x", F.coalesce("x", "fill"))
    edges = binning.quantile_edges(filled, q).join(fill, "feature")
    num_bins = binning.binned_counts(filled, edges.select("feature", "edges"), label=LABEL)
    num_scores = num_bins.select("feature", F.col("bin_index").cast("string").alias("level"),
                                 "rows", "events")
    parts = [num_scores]
    if strs:
        slong = binning.long_strings(labelled, strs, ids=[LABEL]).withColumn(
            "v", F.coalesce(F.col("v"), F.lit("Missing")))
        cat = slong.groupBy("feature", F.col("v").alias("level")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("events"))
        missing = labelled.sparkSession.createDataFrame(
            [(c, "Missing") for c in strs], "feature string, level string")
        cat = missing.join(cat, ["feature", "level"], "full").fillna(0, ["rows", "events"])
        parts.append(cat)
    scores = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    n_used = F.when(F.col("rows") == 0, F.lit(1)).otherwise(F.col("rows"))
    scores = scores.withColumns({"rows": n_used.cast("long"), "events": F.col("events").cast("long")})
    scores = scores.withColumn("score", binning.smoothed_score(F.col("events"), F.col("rows"), p,
                                                               WOE_SMOOTHING, WOE_EPSILON))
    return binning.cap_to_feature_max(scores), edges


def woe_score_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    scores, _ = fit_event_rate_scores(_train(spark, base_dir))
    return scores.select("feature", "level", "rows", "events", "score")


def apply_event_rate_scores(df: DataFrame, scores: DataFrame, edges: DataFrame, nums, strs) -> DataFrame:
    """Long-form scores (key, feature, score) of any applicant rows: a number
    takes its bin's score (missing as the fill value, out of range null), a
    string its category's, a missing string the 'Missing' score and an unseen
    one null."""
    parts = []
    if nums:
        long = binning.long_numeric(df, nums, ids=[KEY])
        j = long.join(F.broadcast(edges), "feature")
        j = j.withColumn("level", binning.bin_index(F.coalesce("x", "fill"), F.col("edges")).cast("string"))
        parts.append(j.select(KEY, "feature", "level"))
    if strs:
        slong = binning.long_strings(df, strs, ids=[KEY])
        parts.append(slong.select(KEY, "feature", F.coalesce("v", F.lit("Missing")).alias("level")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # Shuffled by level, all rows of a common category would meet in one task.
    # The table has one row for each bin or category.
    small = F.broadcast(scores.select("feature", "level", "score"))
    return rows.join(small, ["feature", "level"], "left") \
               .select(KEY, "feature", "score")


def woe_score_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of training and scoring applicants from the training fit."""
    train = _train(spark, base_dir)
    test = read_table(spark, base_dir, "application_test")
    scores, edges = fit_event_rate_scores(train)
    nums, strs = feature_columns(train)
    both = train.drop(LABEL).unionByName(test)
    return apply_event_rate_scores(both, scores, edges, nums, strs)


def quantile_information_value(spark: SparkSession, base_dir: str, q: int = 10,
                               threshold: float = 0.02) -> DataFrame:
    """IV of each applicant feature over ten equal-frequency bins (or one
    bin per category) plus a missing bin, with each bin's WoE."""
    labelled = _labelled(spark, base_dir)
    nums, strs = feature_columns(labelled)
    long = binning.long_numeric(labelled, nums, ids=[LABEL])
    edges = binning.quantile_edges(long, q)
    nb = binning.binned_counts(long.where(F.col("x").isNotNull()), edges, label=LABEL)
    nb = nb.select("feature", F.col("bin_index").cast("string").alias("bin"), "rows", "events")
    miss_num = long.where(F.col("x").isNull()).groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("events"))
    parts = [nb]
    slong = binning.long_strings(labelled, strs, ids=[LABEL]) if strs else None
    if slong is not None:
        parts.append(slong.where(F.col("v").isNotNull()).groupBy("feature", F.col("v").alias("bin"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("events")))
        miss_str = slong.where(F.col("v").isNull()).groupBy("feature").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("events"))
        miss_num = miss_num.unionByName(miss_str)
    names = labelled.sparkSession.createDataFrame([(c,) for c in nums + strs], "feature string")
    missing = names.join(miss_num, "feature", "left").select(
        "feature", F.lit("missing").alias("bin"), F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("events", F.lit(0)).alias("events"))
    parts.append(missing)
    bins = parts[0]
    for p in parts[1:]:
        bins = bins.unionByName(p)
    bins = bins.select("feature", "bin", F.col("events").cast("long").alias("events"),
                       (F.col("rows") - F.col("events")).cast("long").alias("non_events"))
    iv = binning.information_value(bins)
    return iv.select("feature", "bin", "events", "non_events", "woe", "iv_part", "iv",
                     (F.col("iv") >= threshold).cast("int").alias("kept"))


def _correlation_with_label(long: DataFrame) -> DataFrame:
    both = long.where(F.col("x").isNotNull())
    r = F.try_divide(F.covar_samp("x", F.col(LABEL).cast("double")),
                     F.stddev_samp("x") * F.stddev_samp(F.col(LABEL).cast("double")))
    return both.groupBy("feature").agg(r.alias("r"))


def monotone_quantile_bins(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """Merge adjacent quantile bins until the event rate is monotone in the
    direction of the feature's correlation with the label (isotonic fit by
    pooling adjacent violators, one small pandas group per feature)."""
    labelled = _labelled(spark, base_dir)
    nums, _ = feature_columns(labelled)
    long = binning.long_numeric(labelled, nums, ids=[LABEL])
    edges = binning.quantile_edges(long, q)
    bins = binning.binned_counts(long.where(F.col("x").isNotNull()), edges, label=LABEL)
    bins = bins.join(_correlation_with_label(long), "feature", "left")
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("run_index", T.IntegerType()),
                           T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
                           T.StructField("rows", T.LongType()), T.StructField("events", T.LongType()),
                           T.StructField("rate", T.DoubleType()), T.StructField("direction", T.StringType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf["r"].iloc[0]
        increasing = not (r is not None and r == r and r < 0)
        runs = binning.isotonic_runs(pdf, increasing)
        return pd.DataFrame([{"feature": pdf["feature"].iloc[0], "run_index": i,
                              "lower": u["lower"], "upper": u["upper"], "rows": u["rows"],
                              "events": u["events"],
                              "rate": u["events"] / u["rows"] if u["rows"] else None,
                              "direction": "increasing" if increasing else "decreasing"}
                             for i, u in enumerate(runs)], columns=schema.fieldNames())

    return bins.groupBy("feature").applyInPandas(fit, schema)


def category_risk_groups(spark: SparkSession, base_dir: str, upper: float = 8.2,
                         lower: float = 8.2) -> DataFrame:
    """High and low risk flags per applicant category by event percentage."""
    labelled = _labelled(spark, base_dir)
    _, strs = feature_columns(labelled)
    slong = binning.long_strings(labelled, strs, ids=[LABEL]).where(F.col("v").isNotNull())
    g = slong.groupBy(F.col("feature").alias("column"), F.col("v").alias("category")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("events"))
    g = g.withColumn("rate", F.bround(100.0 * F.col("events") / F.col("rows"), 1))
    high, low = binning.risk_flags(F.col("rate"), upper, lower, F.col("events"))
    return g.withColumns({"high_risk": high, "low_risk": low})


def fit_imputer_scaler(train: DataFrame, columns) -> DataFrame:
    """Training mean and population deviation of mean-filled values per
    feature; features with no training value are left out; deviation 0 is
    taken as 1.  One row per feature."""
    long = binning.long_numeric(train, columns)
    n_all = train.count()
    stats = long.groupBy("feature").agg(F.avg("x").alias("mean"), F.count("x").alias("n"),
                                        F.var_pop("x").alias("vp"))
    stats = stats.where(F.col("n") > 0)
    pop = F.sqrt(F.col("vp") * F.col("n") / F.lit(n_all))
    return stats.select("feature", "mean", F.when(pop > 0, pop).otherwise(F.lit(1.0)).alias("std"))


def impute_and_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean-filled and standardized numeric applicant features for training
    and scoring rows, from training statistics."""
    train = _train(spark, base_dir)
    test = read_table(spark, base_dir, "application_test")
    nums, _ = feature_columns(train)
    stats = fit_imputer_scaler(train, nums)
    both = train.drop(LABEL).unionByName(test)
    long = binning.long_numeric(both, nums, ids=[KEY]).join(F.broadcast(stats), "feature")
    filled = F.coalesce(F.col("x"), F.col("mean"))
    return long.select(KEY, "feature", filled.alias("filled"),
                       ((filled - F.col("mean")) / F.col("std")).alias("z"))


def auc_by_group(scored: DataFrame, groups, score: str, label: str = LABEL) -> DataFrame:
    """Exact ROC AUC per group (ties count half) from counts per distinct
    score and running non-event totals; no group sits in one task."""
    counts = scored.groupBy(*groups, score).agg(
        F.sum(F.col(label).cast("long")).alias("ev"),
        (F.count(F.lit(1)) - F.sum(F.col(label).cast("long"))).alias("ne"))
    ranked = running_sums(counts, list(groups), [score], ["ne"])
    per = ranked.groupBy(*groups).agg(
        F.sum(F.col("ev") * (F.col("ne_before") + 0.5 * F.col("ne"))).alias("num"),
        F.sum("ev").alias("events"), F.sum("ne").alias("non_events"))
    auc = F.when((F.col("events") > 0) & (F.col("non_events") > 0),
                 F.col("num") / (F.col("events").cast("double") * F.col("non_events")))
    return per.select(*groups, (F.col("events") + F.col("non_events")).cast("long").alias("rows"),
                      F.col("events").cast("long").alias("events"), auc.alias("auc"))


def single_feature_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC and Gini of each numeric applicant feature used alone."""
    labelled = _labelled(spark, base_dir)
    nums, _ = feature_columns(labelled)
    long = binning.long_numeric(labelled, nums, ids=[LABEL]).where(F.col("x").isNotNull())
    # A feature without any value has no rows to rank, but is still reported.
    names = spark.createDataFrame([(name,) for name in nums], "feature string")
    out = names.join(auc_by_group(long, ["feature"], "x"), "feature", "left") \
               .fillna(0, ["rows", "events"])
    return out.withColumn("gini", 2 * F.col("auc") - 1)


def score_classification_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages
    for the score 1 - EXT_SOURCE_2 cut at ``threshold``."""
    rows = _labelled(spark, base_dir).where(F.col("EXT_SOURCE_2").isNotNull())
    pred = ((1 - F.col("EXT_SOURCE_2")) >= threshold).cast("int")
    c = rows.select(F.col(LABEL).alias("y"), pred.alias("p")).groupBy("y", "p").count().collect()
    m = {(r["y"], r["p"]): r["count"] for r in c}
    out, total = [], sum(m.values())
    per = {}
    for cls in (0, 1):
        tp = m.get((cls, cls), 0)
        predicted = sum(v for (y, p), v in m.items() if p == cls)
        support = sum(v for (y, p), v in m.items() if y == cls)
        prec = tp / predicted if predicted else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[cls] = (prec, rec, f1, support)
        out.append((str(cls), prec, rec, f1, support))
    acc = (m.get((0, 0), 0) + m.get((1, 1), 0)) / total if total else 0.0
    out.append(("accuracy", acc, acc, acc, total))
    out.append(("macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], total))
    w = [(per[0][i] * per[0][3] + per[1][i] * per[1][3]) / total if total else 0.0 for i in range(3)]
    out.append(("weighted avg", *w, total))
    return spark.createDataFrame(out, "label string, precision double, recall double, f1 double, support bigint")


def class_weights(labelled: DataFrame) -> DataFrame:
    """Weight n / (2 n_c) per class, so both classes weigh n / 2."""
    counts = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    n = counts.agg(F.sum("rows").alias("__n"))
    return counts.crossJoin(n).select(LABEL, "rows", (F.col("__n") / (2.0 * F.col("rows"))).alias("weight"))


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_weights(_labelled(spark, base_dir).select(LABEL))


def fold_sizes(n0: int, n1: int, k: int):
    """Rows of each class per fold when the sorted labels are dealt
    round-robin: label position j goes to fold j mod k."""
    s0 = [len(range(f, n0, k)) for f in range(k)]
    s1 = [len(range(n0 + ((f - n0) % k), n0 + n1, k)) for f in range(k)]
    return s0, s1


def stratified_fold_assignment(labelled: DataFrame, k: int = 5) -> DataFrame:
    """Fold of each labelled applicant: within each class, ascending ids
    fill folds 0..k-1 in contiguous blocks of the round-robin class sizes.
    The rank within a class comes from bucketed running counts."""
    counts = {r[LABEL]: r["count"] for r in labelled.groupBy(LABEL).count().collect()}
    s0, s1 = fold_sizes(counts.get(0, 0), counts.get(1, 0), k)
    ranked = running_sums(labelled.select(KEY, LABEL).withColumn("one", F.lit(1)), [LABEL], [KEY],
                          ["one"])
    rank = F.col("one_before")
    fold = F.lit(k - 1)
    for sizes, cls in ((s0, 0), (s1, 1)):
        bounds = [sum(sizes[:f + 1]) for f in range(k)]
        expr = F.lit(k - 1)
        for f in reversed(range(k)):
            expr = F.when(rank < bounds[f], F.lit(f)).otherwise(expr)
        fold = F.when(F.col(LABEL) == cls, expr).otherwise(fold)
    return ranked.select(KEY, LABEL, fold.cast("int").alias("fold"))


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return stratified_fold_assignment(_labelled(spark, base_dir), k)
