"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space before a visible character. GPT-style tokens never span it, so texts
#: can be cut there without a change in their tokens. The same holds between a
#: letter and a full stop or comma, and between a line end and a letter, if the
#: line end is the only white space there.
WORD_START = re.compile(r" (?=\S)")
#: A space that belongs to a longer stretch of white space.
WIDE_SPACE = re.compile(r" \s")


def cut_lines(text: str) -> list[str]:
    """The text cut before each line that begins with a letter."""
    lines = text.split("\n")
    if len(lines) == 1:
        return lines
    starts = [at for at, line in enumerate(lines)
              if not at or line[:1].isalpha() and lines[at - 1] and not lines[at - 1][-1].isspace()]
    return ["\n".join(lines[begin:end]) + "\n" for begin, end in zip(starts, starts[1:])] \
        + ["\n".join(lines[starts[-1]:])]


def cut_words(texts: list[str]) -> tuple[pa.ListArray, np.ndarray]:
    """Texts cut at each space before a visible character, without it.

    Also returns which text each row belongs to, as rows with wider spaces,
    which take longer to cut, come last.
    """
    wide = np.array([text[-1:] == " " or WIDE_SPACE.search(text) is not None for text in texts], bool)
    plain = pc.split_pattern(pa.array(list(compress(texts, ~wide)), pa.string()), " ")
    other = pa.array([WORD_START.split(text) for text in compress(texts, wide)], plain.type)
    return pa.concat_arrays([plain, other]), np.argsort(wide, kind="stable")


class _Words:
    """Ids of words that all follow ``before``, a space or nothing."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], before: str, limit: int):
        self.encode, self.before, self.limit = encode, before, limit
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()
        self.size = 0
        self.marks = dict(zip(".,", encode([".", ","])))

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of some distinct words."""
        if self.size > self.limit:
            self.known = {word: self.known[word] for word in self.again}
            self.size, self.again = sum(map(len, self.known)), set()
            if 2 * self.size > self.limit:
                self.known, self.size = {}, 0
        ids = list(map(self.known.get, words))
        self.again.update(compress(words, ids))
        new = [at for at, found in enumerate(ids) if found is None]
        stems = [word[:-1] if word[-1:] in self.marks and word[-2:-1].isalpha() else word
                 for word in map(words.__getitem__, new)]
        fresh = [stem for stem in dict.fromkeys(stems) if stem not in self.known]
        self.known.update(zip(fresh, self.encode([self.before + stem for stem in fresh])))
        self.size += sum(map(len, fresh))
        for at, stem in zip(new, stems):
            word, found = words[at], self.known[stem]
            if len(word) != len(stem):
                found += self.marks[word[-1]]
            ids[at] = found
        return ids


class WordCache:
    """``encode`` turns strings into ids as bytes; results are kept for reuse.

    About ``limit`` characters of distinct words are remembered.  Beyond that,
    words met in one call only are forgotten, or all of them if the others take
    over half of the room, so a task's memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int):
        self.first = _Words(encode, "", limit // 8)
        self.later = _Words(encode, " ", limit)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, one after another."""
        if not texts:
            return []
        lines = list(map(cut_lines, texts))
        line_ids = self._encode_lines(list(chain.from_iterable(lines)))
        ends = list(accumulate(map(len, lines), initial=0))
        return [b"".join(line_ids[begin:end]) for begin, end in zip(ends, ends[1:])]

    def _encode_lines(self, lines: list[str]) -> list[bytes]:
        rows, order = cut_words(lines)
        words, starts = rows.flatten(), rows.offsets.to_numpy()
        follows = np.ones(len(words), bool)
        follows[starts[:-1]] = False
        place, ids = np.empty(len(words), np.int64), []
        for kind, chosen in ((self.later, follows), (self.first, ~follows)):
            coded = words.filter(pa.array(chosen)).dictionary_encode()
            place[chosen] = coded.indices.to_numpy() + len(ids)
            # NumPy turns strings into Python's several times as fast as Arrow does.
            ids += kind.ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        found = pa.array(ids, pa.large_binary()).take(pa.array(place))
        ends = np.frombuffer(found.buffers()[1], np.int64)[starts].tolist()
        data = (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        out = [b""] * len(lines)
        for line, begin, end in zip(order.tolist(), ends, ends[1:]):
            out[line] = data[begin:end]
        return out
