"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into segments that lie on a ring.  If two fingerprints
differ in at most d of 64 bits, then from some segment on every chain of l
consecutive segments differs in at most l*d/m bits, m being the number of
segments.  The shortest chains thus have to be equal, which is an equality
join; fingerprints that share no such chain with another are pruned.  The
remaining budget beyond the chain is spent on single flipped bits: fingerprints
that meet in one flipped value are compared bit by bit.

Each value is met by 65 distinct fingerprints at most, so no group of copies,
however large, turns into pairs: every member is linked to one of its group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from credence.llm.components import connected_components
from credence.llm.texts import documents, map_texts, raw_texts
from credence.session import stored

BITS = 64
SEED = 42


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text
    with fewer words than a shingle is one shingle; one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.frombuffer(b"".join(map(partial(xxh64_digest, seed=SEED), shingles)), np.uint8)
    hashes = hashes.reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 15):
        ones += np.unpackbits(hashes[begin:begin + (1 << 15)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of each document's whole text."""
    def work(batch: pa.RecordBatch) -> dict:
        return {"fingerprint": [text_fingerprint(t, shingle_words)
                                for t in raw_texts(batch.column("text"))]}

    return map_texts(docs, work, "fingerprint long")


def _chain(value: Column, start: int, length: int) -> Column:
    """``length`` bits of the ring from bit ``start`` on."""
    if not start:
        turned = value
    else:
        turned = F.shiftleft(value, BITS - start).bitwiseOR(F.shiftrightunsigned(value, start))
    return turned.bitwiseAND(F.lit((1 << length) - 1))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(values: DataFrame, max_distance: int = 2, segments: int = 16) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_distance`` bits.

    ``values`` holds distinct fingerprints (long) in its only column.  Pairs in
    a dense group are joined through a common neighbour instead of one by one.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("links are found for distances of 0, 1 or 2 bits")
    if BITS % segments or segments <= max_distance:
        raise ValueError("segments must divide 64 and outnumber the distance")
    values = values.toDF("value")
    if not max_distance:
        return values.select(F.col("value").alias("a"), F.col("value").alias("b")).where("a <> b")
    width = BITS // segments
    equal = (-(-segments // max_distance) - 1) * width
    chains = values.select("value", F.explode(F.array(*(
        F.struct(F.lit(start).alias("start"), _chain(F.col("value"), start, equal).alias("bits"),
                 F.lit(_signed(~(((1 << equal) - 1) << start | ((1 << equal) - 1) << start >> BITS)
                               & (1 << BITS) - 1)).alias("rest"))
        for start in range(0, BITS, width)))).alias("chain")).select("value", "chain.*")
    shared = (chains.groupBy("start", "bits")
              .agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .where("low <> high").select("start", "bits"))
    near = (chains.join(shared, ["start", "bits"])
            .groupBy("value").agg(F.bit_or("rest").alias("rest")))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    met = (near.select("value", F.explode(F.filter(
                flips, lambda flip: flip.bitwiseAND(F.col("rest")) == flip)).alias("flip"))
           .groupBy(F.col("value").bitwiseXOR(F.col("flip")).alias("meeting"))
           .agg(F.collect_set("value").alias("members"))
           .where(F.size("members") > 1))
    hub = F.when(F.array_contains("members", F.col("meeting")), F.col("meeting")) \
           .otherwise(F.array_min("members"))
    return (met.select(hub.alias("a"), F.explode("members").alias("b"))
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links.
    Missing and empty texts share fingerprint 0.  Repeated rows fall into one
    group and each keep their result; rows without a doc_id get the group's id
    too, which is null only if no member has one.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "values")
    links = fingerprint_links(values.select("fingerprint"), max_distance)
    labels = connected_components(links)
    members = values.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
                    .withColumn("component", F.coalesce("component", "fingerprint"))
    groups = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group.

    Rows that repeat a doc_id count as one document and stay together.
    """
    extra = (near_duplicate_groups(docs, shingle_words, max_distance)
             .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, for three-word shingles and two bits."""
    groups = near_duplicate_groups(documents(spark, base_dir), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
