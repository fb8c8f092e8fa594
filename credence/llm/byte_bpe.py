"""Byte-level BPE encoding and decoding with NumPy matrices.

A text is split by a pattern and each distinct piece is encoded once per task.
Pieces of similar length fill one padded matrix of token ids.  In every round
each row merges its leftmost pair of minimum rank; the ranks of pairs come
from a hashed table, and finished rows leave the matrix.  A pair may merge if
the bytes of both tokens together are a token, whose rank is its id.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from credence.llm.texts import documents, map_texts
from credence.llm.word_cache import WordCache

#: How the vocabulary's authors split text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Letters and numbers that Unicode has added since version 16. The tokenizer's
#: authors split by version 16, where these were no letters or numbers yet.
NEW_LETTERS = """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d
    107bb-107bf 10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11df1 16ea0-16eb8
    16ebb-16ed3 16ff2-16ff3 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191
    191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff
    1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f
    2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
NEW_NUMBERS = "11de0-11de9 1246f 12475-1247f 12550-12686 16ff4-16ff6"

NONE = np.int32(2 ** 31 - 1)
#: Pieces above so many bytes merge over a heap, in n log n steps.
LONG_PIECE = 1024
#: Characters of distinct words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def _splitter(pattern: str) -> regex.Pattern:
    """Compile the pattern with the letters and numbers of Unicode 16."""
    for name, new in (("L", NEW_LETTERS), ("N", NEW_NUMBERS)):
        ranges = "".join("-".join(f"\\U{int(end, 16):08x}" for end in part.split("-"))
                         for part in new.split())
        pattern = pattern.replace(f"[^\\s\\p{{L}}\\p{{N}}]", "[^\\s@L@N]") \
                         .replace(f"\\p{{{name}}}", f"[\\p{{{name}}}--[{ranges}]]") \
                         .replace(f"@{name}", f"[\\p{{{name}}}--[{ranges}]]")
    return regex.compile(pattern, regex.VERSION1)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(2 * len(left) + 2))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slot = (slot[~placed] + 1) & (1 << self.bits) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or NONE."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        found = self.values[slot]
        open_ = np.flatnonzero(self.keys[slot] != keys)
        slot, keys = slot[open_], keys[open_]
        while len(open_):
            here = self.keys[slot]
            found[open_] = np.where((here == keys), self.values[slot], NONE)
            more = (here != keys) & (here != -1)
            open_, keys = open_[more], keys[more]
            slot = (slot[more] + 1) & (1 << self.bits) - 1
        return found.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for ranks given as ``base64(token) rank`` lines."""

    def __init__(self, ranks: bytes):
        self.rank = {base64.b64decode(token): int(rank)
                     for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.token = dict(zip(self.rank.values(), self.rank))
        pairs = [(self.rank[t[:i]], self.rank[t[i:]], r) for t, r in self.rank.items()
                 for i in range(1, len(t)) if t[:i] in self.rank and t[i:] in self.rank]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.first = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        byte = np.repeat(self.first[None], 256, axis=0)
        self.byte_pairs = self.pairs.find(byte.T, byte)
        ordered = [self.token.get(i, b"") for i in range(max(self.token) + 1)]
        self.length = np.array([len(t) for t in ordered])
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.split = _splitter(PATTERN).findall
        self.words = WordCache(self._encode_words, REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.words.encode_texts(texts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces = [(word,) if word.isalpha() or word[1:].isalpha() and word[0] == " "
                  else self.split(word) for word in words]
        distinct = list(set(chain.from_iterable(pieces)))
        merged = dict(zip(distinct, self.merge([piece.encode() for piece in distinct])))
        return [b"".join(map(merged.__getitem__, row)) for row in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of ids stands for."""
        order = np.frombuffer(ids, "<u4")
        length = self.length[order]
        end = np.cumsum(length)
        shift = np.repeat(self.begin[order] - end + length, length)
        return self.bytes[shift + np.arange(len(shift))].tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, in matrices of rows of similar length."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.rank.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for power, rows in buckets.items():
            at_once = max(1, (1 << 18) >> power)
            for begin in range(0, len(rows), at_once):
                chunk = rows[begin:begin + at_once]
                for i, ids in zip(chunk, self._merge_rows([pieces[i] for i in chunk])):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        length = np.array([len(p) for p in pieces])
        width = int(length.max())
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        raw = raw.reshape(-1, width)
        ids = self.first[raw]
        ranks = np.full(raw.shape, NONE, np.int32)
        ranks[:, :-1] = self.byte_pairs[raw[:, :-1], raw[:, 1:]]
        ranks[np.arange(width) >= length[:, None] - 1] = NONE
        row, finished = np.arange(len(pieces)), []
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            done = best == NONE
            if done.any():
                used = np.arange(ids.shape[1]) < length[done, None]
                finished.append((row[done], length[done], ids[done][used]))
                ids, ranks, length, row = ids[~done], ranks[~done], length[~done], row[~done]
                at, best = at[~done], best[~done]
                if not len(row):
                    break
            # Each row loses the second column of its merged pair.
            lines = np.arange(len(row))
            keep = np.ones(ids.shape, bool)
            keep[lines, at + 1] = False
            ids[lines, at] = best
            ids = ids[keep].reshape(len(row), -1)
            ranks = ranks[keep].reshape(len(row), -1)
            length -= 1
            ranks[lines, at] = NONE
            left, right = at > 0, at < length - 1
            line = np.concatenate([lines[left], lines[right]])
            begin = np.concatenate([at[left] - 1, at[right]])
            ranks[line, begin] = self.pairs.find(ids[line, begin], ids[line, begin + 1])
        out = [b""] * len(pieces)
        for rows, lengths, flat in finished:
            whole, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
            for i, begin, end in zip(rows.tolist(), [0, *ends], ends):
                out[i] = whole[begin:end]
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long row, over a heap of its pairs."""
        ids = self.first[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NONE)]
        heapq.heapify(heap)
        ids, size = ids.tolist(), len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        token, rank = self.token, self.rank
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else size
            if j >= size or rank.get(token[ids[i]] + token[ids[j]]) != best:
                continue
            ids[i], ids[j], after[i] = best, None, after[j]
            if after[j] < size:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    joined = rank.get(token[ids[left]] + token[ids[after[left]]])
                    if joined is not None:
                        heapq.heappush(heap, (joined, left))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file of a vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens and ids (array) of each document's whole text.

    A missing or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> dict:
        ids = [np.frombuffer(x, "<i4") for x in _encoder(shared.value).encode(batch.column("text").to_pylist())]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return {"n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}

    return map_texts(docs, work, "n_tokens long, ids array<int>")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of ids and decoded bytes."""
    return token_digests(documents(spark, base_dir), read_ranks())


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode each text: n_tokens, ids_sha256 and decoded_sha256."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> dict:
        bpe = _encoder(shared.value)
        ids = bpe.encode(batch.column("text").to_pylist())
        return {"n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]}

    return map_texts(docs, work, "n_tokens long, ids_sha256 string, decoded_sha256 string")
