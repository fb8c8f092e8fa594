"""Spelling variants: words that differ by one character from a more common one.

Comparing all words of a vocabulary in pairs is out of the question, and so is
shuffling all their possible edits.  Instead each word's edits are probed, as
hashes, against Bloom filters of the vocabulary.  There is one filter for each
word length, so a task that works on words of one length fetches two of them.
Only the few edits that seem to be words reach the join with the vocabulary,
which removes the false ones.

An edit's hash follows from the word's in a few operations, because a word is
hashed as a polynomial of its characters.  NumPy computes those of all edits of
many words at a time; no edited string is ever built.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.texts import id_and_text, slices, text_bytes
from credence.session import stored

#: Words are runs of these characters; A-Z count as a-z.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_RUN = re.compile(f"[{LETTERS}]+")

#: A task adds up the counts of so many distinct words before it sends them.
HELD_WORDS = 400_000
#: Characters of words, and edits, that a task works on at a time.
SLICE_CHARS, SLICE_EDITS = 1 << 16, 1 << 21

#: Words whose edits one task probes; a hundred thousand take some seconds.
TASK_WORDS = 100_000

#: Words of this length and longer share a filter.
LONGEST = 40
#: Bits of a filter for each word, and 64-bit blocks of the largest filter.
#: Beyond that size a filter lets more false edits through to the join; no
#: true one is lost.
WORD_BITS, MOST_BLOCKS = 32, 1 << 22
#: Blocks of a filter that are packed, and sent to the driver, as one value.
SEGMENT = 1 << 14
#: Bits that a word sets in its block.
SET_BITS = 6

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """word and n: how often each word occurs in the whole texts.

    Only words of ``shortest`` characters that occur ``least`` times are kept.
    Repeated rows all count; missing and empty texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def send():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()

        for batch in slices(batches):
            # bytes.lower() leaves all letters but A-Z alone.
            text = b"\n".join(batch.column("text").cast(pa.binary()).to_pylist()).lower().decode()
            held.update(word for word in _RUN.findall(text) if len(word) >= shortest)
            if len(held) >= HELD_WORDS:
                yield from send()
        yield from send()

    return (id_and_text(docs).select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and where each word begins."""
    data, offsets = text_bytes(words)
    text = data[offsets[0]:offsets[-1]]
    begins = (text & 0xC0) != 0x80
    points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(begins)])[offsets - offsets[0]]


def _powers(count: int, factor: int) -> np.ndarray:
    """factor**0, factor**1, ... modulo 2**64."""
    powers = np.full(max(count, 1), factor, _U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit polynomial hash of each word."""
    points, starts = _characters(words)
    length = np.diff(starts)
    place = np.arange(len(points)) - np.repeat(starts[:-1], length)
    terms = (points.astype(_U) + _U(1)) * _powers(int(length.max(initial=0)), _BASE)[place]
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(terms, dtype=_U)])
    return sums[starts[1:]] - sums[starts[:-1]]


def _probes(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash in a filter of so many blocks, and its bits there."""
    mixed = hashes ^ (hashes >> _U(32))
    mixed *= _U(0xD6E8FEB86659FD93)
    mixed ^= mixed >> _U(32)
    block = (mixed & _U(blocks - 1)).astype(np.int64)
    mixed *= _U(0xD6E8FEB86659FD93)
    bits = np.zeros(len(mixed), _U)
    for step in range(SET_BITS):
        bits |= _U(1) << ((mixed >> _U(58 - 6 * step)) & _U(63))
    return block, bits


def _hashed(words: DataFrame) -> DataFrame:
    """The words with their hash and the number of their filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(word_hashes(batch.column(0)).view(np.int64))],
                    ["word", "n", "hash"])

    return (words.select("word", "n").mapInArrow(run, "word string, n long, hash long")
            .withColumn("filter", F.least(F.length("word"), F.lit(LONGEST))))


def word_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words' hashes for each word length."""
    sizes = {row["filter"]: min(MOST_BLOCKS, 1 << max(0, (row["count"] * WORD_BITS // 64 - 1).bit_length()))
             for row in words.groupBy("filter").count().collect()}

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, hashes = (np.asarray(column) for column in batch.columns)
            for number in np.unique(which):
                block, bits = _probes(hashes[which == number].view(_U), sizes[int(number)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), number, np.int32)), pa.array(block // SEGMENT),
                     pa.array(block % SEGMENT), pa.array(bits.view(np.int64))],
                    ["filter", "segment", "block", "bits"])

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        packed = np.zeros(min(SEGMENT, sizes[key[0].as_py()]), np.int64)
        np.bitwise_or.at(packed, rows.column("block").to_numpy(), rows.column("bits").to_numpy())
        return pa.table({"filter": [key[0]], "segment": [key[1]], "packed": [packed.tobytes()]})

    parts = (words.select("filter", "hash")
             .mapInArrow(probe, "filter int, segment long, block long, bits long")
             .groupBy("filter", "segment").applyInArrow(pack, "filter int, segment long, packed binary"))
    filters = {number: np.zeros(size, _U) for number, size in sizes.items()}
    for row in parts.toLocalIterator():
        begin = row["segment"] * SEGMENT
        part = np.frombuffer(row["packed"], _U)
        filters[row["filter"]][begin:begin + len(part)] = part
    return filters


def _edits(points: np.ndarray, starts: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all one-character edits of some words.

    Yields how many characters the edits remove, the words' numbers and the
    hashes.  Being near goes both ways, so it is enough that the longer of two
    words drops a character, and that a character turns into a later one.
    """
    length = np.diff(starts)
    owner = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(points)) - starts[owner]
    power = _powers(int(length.max(initial=0)), _BASE)[place]
    value = points.astype(_U) + _U(1)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(value * power, dtype=_U)])
    before, after = sums[:-1] - sums[starts[owner]], sums[starts[owner + 1]] - sums[1:]
    # Dropping either of two equal neighbours gives the same word.
    drops = np.flatnonzero((place == 0) | (points != np.concatenate([points[:1], points[:-1]])))
    yield 1, owner[drops], before[drops] + after[drops] * _U(_INVERSE)
    rows = max(1, SLICE_EDITS // max(1, len(letters)))
    for begin in range(0, len(points), rows):
        part = slice(begin, begin + rows)
        at, letter = np.nonzero(letters[None, :] > points[part, None])
        at += begin
        yield 0, owner[at], before[at] + after[at] + (letters[letter].astype(_U) + _U(1)) * power[at]


def likely_pairs(words: DataFrame, filters: dict[int, Broadcast], letters: str = LETTERS) -> DataFrame:
    """Hashes of words and of those of their edits that pass the filters."""
    alphabet = np.array(sorted(map(ord, letters)), np.uint32)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word", SLICE_CHARS):
            length = np.asarray(batch.column("length"))
            hashes = np.asarray(batch.column("hash"))
            for size in np.unique(length):
                chosen = np.flatnonzero(length == size)
                points, starts = _characters(batch.column("word").take(pa.array(chosen)))
                for fewer, owner, edited in _edits(points, starts, alphabet):
                    held = filters.get(min(int(size) - fewer, LONGEST))
                    if held is None:
                        continue
                    block, bits = _probes(edited, len(held.value))
                    passed = np.flatnonzero(held.value[block] & bits == bits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[chosen[owner[passed]]]), pa.array(edited[passed].view(np.int64))],
                        ["hash", "near_hash"])

    by_length = words.select("word", "hash", F.length("word").alias("length"))
    # Words of one length meet in neighbouring tasks, which then share filters.
    return (by_length.repartitionByRange(words.count() // TASK_WORDS + 1, "length", "hash")
            .mapInArrow(probe, "hash long, near_hash long"))


def near_words(words: DataFrame, letters: str = LETTERS) -> DataFrame:
    """word, near and near_n for all words one inserted, deleted or replaced
    character apart; each pair in both directions.

    ``words`` is a stored table of word, n, hash and filter.
    """
    context = words.sparkSession.sparkContext
    filters = {number: context.broadcast(blocks) for number, blocks in word_filters(words).items()}
    likely = stored(likely_pairs(words, filters, letters).distinct(), "likely-words")
    left = words.select("hash", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = words.select(F.col("hash").alias("near_hash"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = likely.join(right, "near_hash").join(left, "hash").where(F.levenshtein("a", "b", 1) == 1)
    way = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                            F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(way.alias("way")).select("way.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the last word that is reached from each over ``form``.

    The way doubles with each step, and each form is some times more common
    than the word before, so a few steps do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word of the texts with its common form: word, form, root, n, n_near, form_n.

    ``form`` is the most common of the words one character apart, if it occurs
    ``ratio`` times as often, ties going to the first in code-point order;
    ``root`` is where the forms lead to, or the word itself.  ``n_near`` counts
    the words one character apart.  Words may be of any length.  Texts without
    words, or an empty table, give no rows.
    """
    if ratio < 2:
        raise ValueError("a form has to be at least twice as common")
    words = stored(_hashed(count_words(docs, shortest, least)), "words")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")))
    common = -F.col("best.less") >= ratio * F.col("n")
    listed = stored(
        words.join(best, "word", "left")
        .select("word", F.when(common, F.col("best.near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = follow_forms(listed.where("form IS NOT NULL"))
    return listed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
