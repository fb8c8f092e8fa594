"""Passages of benchmark items in training documents.

The normalised items form one generalised suffix automaton.  While a document's
words stream through it, the automaton knows the longest sequence ending at the
current word that occurs in some item.  Whenever it reaches the window length,
or a whole item that is shorter, the words of that window are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from credence.llm.texts import documents, raw_texts, slices
from credence.session import stored
from credence.sources.tables import table_path

WINDOW = 13
#: Words of items that one automaton holds. More items are matched in blocks, one
#: pass over the documents each, so that a task holds one automaton at a time.
BLOCK_WORDS = 200_000
#: A document is contaminated if one word in so many, or more, is hit.
COVERAGE = 20

#: Digits, letters and bytes beyond ASCII make words; A-Z count as a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

MATCHES = "n_words long, n_hit long, spans array<struct<begin:long,end:long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of (item_id, words) pairs."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            ends.append(state)
        self.vocabulary = {word for _, words in items for word in words}
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=0)
        # Items that hold a sequence, for the states of whole windows.
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for (item, words), end in zip(items, ends):
            if 0 < len(words) < window:
                self.short.setdefault(end, []).append((len(words), item))
            state = 0
            for word in words:
                state = self.next[state][word]
                if self.length[state] >= window:
                    self.holders.setdefault(self._window_state(state), set()).add(item)

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state == -1:
            self.link[new] = 0
            return new
        known = self.next[state][word]
        exact = self.length[known] == self.length[state] + 1
        self.link[new] = known if exact else self._split(state, word, known)
        return new

    def _state(self, following: dict[bytes, int], length: int, link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, known: int) -> int:
        """Give the shorter sequences that end in ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[state] + 1, self.link[known])
        self.link[known] = copy
        while state != -1 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit stretches of words, ends exclusive, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest:
            return spans, items
        done, known = 0, self.vocabulary
        # Each window covers one of these positions, so all others may wait.
        for probe in range(self.shortest - 1, len(words), self.shortest):
            if probe < done or words[probe] not in known:
                continue
            begin = probe
            while begin > done and words[begin - 1] in known:
                begin -= 1
            done = probe + 1
            while done < len(words) and words[done] in known:
                done += 1
            if done - begin >= self.shortest:
                self._walk(words, begin, done, spans, items)
        return spans, items

    def _walk(self, words, begin, end, spans, items) -> None:
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for at in range(begin, end):
            word = words[at]
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            longest = 0
            if matched >= self.window:
                longest = self.window
                items |= self.holders[self._window_state(state)]
            if self.short:
                suffix = state
                while suffix > 0:
                    for size, item in self.short.get(suffix, ()):
                        if size <= matched:
                            items.add(item)
                            longest = max(longest, size)
                    suffix = link[suffix]
            if longest:
                _cover(spans, at + 1 - longest, at + 1)


def _cover(spans: list[tuple[int, int]], begin: int, end: int) -> None:
    while spans and begin <= spans[-1][1]:
        begin, end = min(begin, spans[-1][0]), max(end, spans[-1][1])
        spans.pop()
    spans.append((begin, end))


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of((row.text or "").encode())
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item_id or "", words))
        size += len(words)
    yield block


def _match(docs: DataFrame, items: DataFrame, window: int, schema: T.StructType, finish) -> DataFrame:
    """Match each text with all items; ``finish`` turns the results into rows.

    ``finish`` takes a record batch of ``docs`` and one dictionary of the
    fields of MATCHES for each row, and returns a batch of ``schema``.  It runs
    in the pass over the last block; the results of earlier ones are stored.
    """
    place, width = docs.columns.index("text"), len(docs.columns)
    held = "matches"
    while held in map(str.lower, docs.columns):
        held += "_"
    between = T.StructType([*docs.schema.fields, T.StructField(held, T.StructType.fromDDL(MATCHES))])
    arrow = to_arrow_schema(between)

    def hand_on(batch, found):
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow.field(width).type)], schema=arrow)

    def matched(block, end, result):
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def run(batches):
            for batch in slices(batches):
                earlier = batch.column(width).to_pylist() if batch.num_columns > width \
                    else [None] * batch.num_rows
                found = []
                for text, before in zip(raw_texts(batch.column(place)), earlier):
                    words = words_of(text or b"")
                    spans, hit = shared.value.match(words)
                    if before:
                        spans += [(span["begin"], span["end"]) for span in before["spans"]]
                        ordered, spans = sorted(spans), []
                        for begin, stop in ordered:
                            _cover(spans, begin, stop)
                        hit.update(before["items"])
                    found.append({"n_words": len(words), "n_hit": sum(e - b for b, e in spans),
                                  "spans": [{"begin": b, "end": e} for b, e in spans],
                                  "items": sorted(hit)})
                yield end(batch.select(range(width)), found)

        return docs.mapInArrow(run, result), shared

    blocks = _blocks(items)
    block = next(blocks)
    for following in blocks:
        rows, shared = matched(block, hand_on, between)
        docs = stored(rows, "matches")
        shared.unpersist()
        block = following
    return matched(block, finish, schema)[0]


def match_items(docs: DataFrame, items: DataFrame, name: str = "matches",
                window: int = WINDOW) -> DataFrame:
    """Add a column that tells which words of each text occur in test items.

    ``name`` holds n_words, n_hit, spans (stretches of hit words, ends
    exclusive) and items (their ids, sorted as strings; an item without an id
    is named "").  A missing or empty text has no words, and an item
    without words matches nothing.  Without items nothing is hit.  Texts may be
    of any length; repeated rows each get their result.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StructType.fromDDL(MATCHES))])
    arrow = to_arrow_schema(schema)

    def add(batch, found):
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow.field(len(arrow) - 1).type)],
                                          schema=arrow)

    return _match(docs, items, window, schema, add)


def is_contaminated(n_hit, n_words, coverage: int = COVERAGE):
    """Whether one word in ``coverage`` or more is hit, for numbers or columns."""
    return (n_hit > 0) & (coverage * n_hit >= n_words)


def _cut(text: str, spans: list[dict]) -> str:
    """The text without the given stretches of words."""
    raw, at, parts = text.encode(), 0, []
    where = [m.span() for m in _WORD.finditer(raw)]
    for span in spans:
        parts.append(raw[at:where[span["begin"]][0]])
        at = where[span["end"] - 1][1]
    return b"".join([*parts, raw[at:]]).decode()


def remove_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                         coverage: int = COVERAGE) -> DataFrame:
    """Drop contaminated documents and cut long passages out of the others.

    A document goes if one word in ``coverage`` or more is hit.  From the rest,
    stretches of at least ``window`` hit words are cut.  Documents without such
    stretches stay as they are.
    """
    place, schema = docs.columns.index("text"), docs.schema

    def clean(batch, found):
        keep = [not is_contaminated(row["n_hit"], row["n_words"], coverage) for row in found]
        batch = batch.filter(pa.array(keep, pa.bool_()))
        long = [[s for s in row["spans"] if s["end"] - s["begin"] >= window]
                for row, kept in zip(found, keep) if kept]
        if any(long):
            column = batch.column(place)
            texts = [_cut(t, s) if s else t for t, s in zip(column.to_pylist(), long)]
            batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type))
        return batch

    cleaned = _match(docs, items, window, schema, clean)
    if "n_chars" in docs.columns:
        length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(schema["n_chars"].dataType))
    return cleaned


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items: item_id and text."""
    return spark.read.parquet(table_path(base_dir, "benchmark"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and the verdict.

    ``items_sha256`` digests the comma-joined ids of the items found.
    """
    matched = match_items(documents(spark, base_dir).select("doc_id", "text"),
                          benchmark(spark, base_dir))
    return matched.select(
        "doc_id", "matches.n_words", "matches.n_hit",
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("matches.n_hit"), F.col("matches.n_words")).alias("contaminated"))
