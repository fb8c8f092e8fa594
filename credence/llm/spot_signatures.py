"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word: "the quick
brown fox" has ``the:quick:brown``.  Running text is full of common words, while
menus, lists and tables hold few, so the set of a document's signatures tells
of its prose.  Two documents are as alike as their sets, by Jaccard.

Sets are partitioned by size.  A pair can be alike only if its partitions are
the same or neighbours; others are pruned before their signatures are looked at.
All of this is built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish; a chain may follow any.
COMMON_WORDS = tuple(sorted(set("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that
    the their they this to was we were which will with you
    als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für
    ich im ist mit nach nicht noch oder sich sie sind so um und von vor war wie wir wird zu zum zur
    au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous on ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella ellos esta este fue ha hay las lo los más muy no para pero por se si sin
    su sus también todo una uno y ya
""".split())))


def add_signatures(rows: DataFrame, text: str = "text", name: str = "signatures", chain: int = 2,
                   common: tuple[str, ...] = COMMON_WORDS) -> DataFrame:
    """The rows with the sorted, distinct hashes of a text's signatures (array<long>).

    Words are runs of letters and digits in lower case, and ``chain`` content
    words make a signature, fewer at the end of a text.  The start of a text
    counts as a common word, so every text with a content word has a signature;
    one without has its whole text as the only one.  A missing or empty text has
    none.  Texts may be of any length, and repeated rows all get their result.
    Other columns stay, but one called like the new one is replaced.
    """
    words = f"{name} words"
    known = ", ".join(f"'{word}'" for word in ("", *common))
    later = "".join(f", substring_index(get(`{words}`, at + {step}), ':', -1)" for step in range(1, chain))
    return (
        rows.withColumn(words, F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
        # Only content words stay; one after a common word is marked by it and a colon.
        .withColumn(words, F.expr(f"""
            filter(transform(`{words}`, (word, at) -> CASE
                WHEN word IN ({known}) THEN NULL
                WHEN at = 0 THEN concat(':', word)
                WHEN `{words}`[at - 1] IN ({known}) THEN concat(`{words}`[at - 1], ':', word)
                ELSE word END), word -> word IS NOT NULL)"""))
        .withColumn(name, F.expr(f"""
            filter(transform(`{words}`, (word, at) ->
                IF(contains(word, ':'), xxhash64(word{later}), NULL)), spot -> spot IS NOT NULL)"""))
        .withColumn(name, F.when(F.size(name) > 0, F.sort_array(F.array_distinct(name)))
                    .when(F.length(text) > 0, F.array(F.xxhash64(text)))
                    .otherwise(F.array().cast("array<long>")))
        .drop(words))


def fingerprint(signatures: str) -> Column:
    """A digest of a set of signatures, in hexadecimal; equal sets have the same."""
    return F.md5(F.array_join(signatures, ",").cast("binary"))


def partition(signatures: str, least: float) -> Column:
    """The partition of a set by its size.

    Sets with a Jaccard of ``least`` lie in the same partition or in neighbours.
    """
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least))


def likeness(a: str, b: str, least: float = 0.8) -> Column:
    """Jaccard of two sets of signatures, or 0 where it is under ``least``.

    Pairs whose sizes rule it out are not compared.  Two empty sets are equal.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (small + large - shared)
    return (F.when(F.col(a) == F.col(b), 1.0)
            .when(F.abs(partition(a, least) - partition(b, least)) > 1, 0.0)
            .when(small < least * large, 0.0)
            .when(jaccard >= least, jaccard).otherwise(0.0))
