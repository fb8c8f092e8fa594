"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out() -> Column:
    """Whether a document is kept for testing: one of five, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and label of about ``rows`` labelled documents.

    Held-out documents are never among them.  If there are more labels, a hash
    of doc_id decides; a document labelled twice counts once, as 1 if any is.
    """
    usable = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = rows / max(rows, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about ``rows`` ids and labels, so the small side has a fixed bound.
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
