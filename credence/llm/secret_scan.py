"""Secrets in documents, found by one automaton over all rules.

The rules' trigger patterns are compiled into a single minimal automaton that
reads every byte of every text once.  Texts are cut into stretches at bytes
that occur in no rule (no secret can span them), and NumPy advances all
stretches of a batch together, one byte per step.  Only the few stretches that
end in an accepting state are walked again, with the automaton of the full
patterns, to read off where each secret begins and ends.

Matches of one kind do not overlap: the leftmost comes first, as long as it
can be.  A private key goes on from its first line to its end marker; without
one, to its last line of key text.  Texts may be of any length.  A missing or
empty text has no secrets, and an empty table no rows.  Repeated rows each get
their own result, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.automaton import Automaton, compile_rules
from credence.llm.texts import documents, map_texts, slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """``trigger`` is contained in every match; ``keep`` must fit a match whole.

    ``rest`` is what belongs to the secret after a match, however long it is.
    """

    kind: str
    pattern: str
    trigger: str
    keep: str = ""
    rest: str = ""


def _either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_ASSIGN = ("(" + "|".join(map(_either_case, ["password", "passwd", "secret", "token", "api_?key"]))
           + ")[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]")

#: Between lines of a key: line ends, also escaped ones, and marks of quoting.
_BREAK = r"(?:\\[nrt]|[\s\"'`>|#*,;+\\])*+"
#: Without an end marker, runs too long for words are key text, and so is a
#: shorter run after them that fills its line or ends in padding.
_KEY_LINES = (rf"(?:(?:{_BREAK}[A-Za-z-]+:\x20[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+)++"
              rf"(?:=++|{_BREAK}[A-Za-z0-9+/]++(?:=++|(?=[\r\n\"'\\]|\Z)))?+)?+")
_KEY_REST = rf"(?:(?:(?!-----).)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----|{_KEY_LINES})"

#: Kinds in the order in which spans that begin together are listed.
RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{8}", r"[^:=]*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}", ".{16,}"),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{32}", ".{32,}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", "-----BEGIN [A-Z]", rest=_KEY_REST),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]{36,}", "gh[oprsu]_"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    Rule("signed_token", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}",
         "eyJ[A-Za-z0-9_-]{2}"),
)
BASE_KINDS = 3

#: Texts are cut at the first byte that no rule reads after so many bytes.
STRETCH = 512

Span = tuple[int, int, int]


@lru_cache
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, Automaton, np.ndarray, list]:
    search = compile_rules([r.trigger for r in rules], anywhere=True)
    exact = compile_rules([r.pattern for r in rules])
    # A byte that leads every state back to the start can be in no match.
    rows = search.table.reshape(-1, search.width)
    outside = ((rows == 1) | (search.accepts[:, None] > 0)).all(axis=0)
    keep = [re.compile(r.keep.encode(), re.DOTALL) if r.keep else None for r in rules]
    # Single steps are faster on lists than on arrays.
    exact = replace(exact, table=exact.table.tolist(), accepts=exact.accepts.tolist(),
                    alive=exact.alive.tolist())
    return search, exact, outside, keep


def _suspects(search: Automaton, outside: np.ndarray, data: np.ndarray,
              offsets: np.ndarray) -> np.ndarray:
    """Begin and end of the stretches in which some trigger matches."""
    base, size = offsets[0], offsets[-1] - offsets[0]
    read = search.byte_class[data[base:offsets[-1]]]
    gaps = np.flatnonzero(outside[read])
    wanted = np.searchsorted(gaps, np.arange(STRETCH, size, STRETCH))
    cuts = np.unique(np.concatenate([offsets - base, gaps[np.unique(wanted[wanted < len(gaps)])]]))
    begin, length = cuts[:-1], np.diff(cuts)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    state = np.ones(len(begin), np.int32)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    for step, count in enumerate(active):
        now = state[:count]
        now *= search.width
        now += read[begin[:count] + step]
        state[:count] = search.table[now]
    hit = np.flatnonzero(search.accepts[state])
    return np.column_stack([begin[hit], begin[hit] + length[hit]]) + base


def _exact_spans(exact: Automaton, keep: list, data: bytes) -> list[Span]:
    """All matches in one stretch as (begin, kind, end), in that order.

    A walk that comes to a state at a place where an earlier one found nothing
    more will not find more either, so the whole takes linear time.
    """
    table, width, accepts, alive = exact.table, exact.width, exact.accepts, exact.alive
    read = exact.byte_class[np.frombuffer(data, np.uint8)].tolist()
    free = [0] * len(keep)
    # State of a fruitless walk at each byte, and the kinds it looked for.
    barren, sought = [0] * len(data), [0] * len(data)
    spans, change = [], 0
    for begin in range(len(data)):
        if begin >= change:
            open_kinds = sum(1 << k for k, at in enumerate(free) if at <= begin)
            change = min((at for at in free if at > begin), default=len(data))
        ends, state, path, useful = {}, 1, [], 0
        for at in range(begin, len(data)):
            state = table[state * width + read[at]]
            if not alive[state] & open_kinds or barren[at] == state and not open_kinds & ~sought[at]:
                break
            path.append(state)
            found = accepts[state] & open_kinds
            if found:
                useful = len(path)
                for kind in range(len(keep)):
                    if found >> kind & 1:
                        ends[kind] = at + 1
        for at in range(useful, len(path)):
            barren[begin + at], sought[begin + at] = path[at], open_kinds
        for kind, end in ends.items():
            free[kind], change = end, begin + 1
            if keep[kind] is None or keep[kind].fullmatch(data, begin, end):
                spans.append((begin, kind, end))
    return sorted(spans)


def scan_texts(column: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[Span]]:
    """Secrets of each text as (begin, kind, end) in code points."""
    search, exact, outside, keep = _compiled(rules)
    data, offsets = text_bytes(column)
    found: list[list[Span]] = [[] for _ in range(len(column))]
    for begin, end in _suspects(search, outside, data, offsets):
        row = int(np.searchsorted(offsets, begin, side="right")) - 1
        found[row].extend((s + begin, k, e + begin)
                          for s, k, e in _exact_spans(exact, keep, data[begin:end].tobytes()))
    rest = [re.compile(r.rest.encode(), re.DOTALL) if r.rest else None for r in rules]
    for row, spans in enumerate(found):
        if spans:
            text = data[offsets[row]:offsets[row + 1]]
            if any(rest[k] for _, k, _ in spans):
                # The rest may lie beyond the stretch that holds the match.
                whole = text.tobytes()
                spans = [(s, k, offsets[row] + rest[k].match(whole, e - offsets[row]).end() if rest[k] else e)
                         for s, k, e in spans]
            point = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            found[row] = sorted((int(point[s - offsets[row]]), k, int(point[e - offsets[row]]))
                                for s, k, e in spans)
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the secrets found: doc_id and spans (kind, begin, end)."""
    def work(batch: pa.RecordBatch) -> dict:
        return {"spans": [[{"kind": rules[k].kind, "begin": s, "end": e} for s, k, e in spans]
                          for spans in scan_texts(batch.column("text"), rules)]}

    return map_texts(docs, work, "spans array<struct<kind:string,begin:long,end:long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows with every secret replaced by ``mark``.

    All other columns stay; n_chars, where there is one, follows the new text.
    """
    place = docs.columns.index("text")

    def cut(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for begin, _, end in spans:
            if begin >= at:
                parts += [text[at:begin], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def run(batches):
        for batch in slices(batches):
            column = batch.column(place)
            found = scan_texts(column.fill_null(""), rules)
            if any(found):
                texts = [cut(t, s) if s else t for t, s in zip(column.to_pylist(), found)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type))
            yield batch

    cleaned = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        length = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and all spans as text.

    A span reads ``kind:begin:end`` in code points, end exclusive.
    ``base_sha256`` digests the spans of the three basic kinds.
    """
    def listed(spans: list[Span]) -> str:
        return ",".join(f"{RULES[k].kind}:{s}:{e}" for s, k, e in spans)

    def work(batch: pa.RecordBatch) -> dict:
        found = scan_texts(batch.column("text"))
        base = [[span for span in spans if span[1] < BASE_KINDS] for spans in found]
        counts = {f"n_{RULES[kind].kind}": [sum(k == kind for _, k, _ in spans) for spans in base]
                  for kind in range(BASE_KINDS)}
        return counts | {
            "base_sha256": [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base],
            "spans": [listed(spans) for spans in found]}

    return map_texts(documents(spark, base_dir), work,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
