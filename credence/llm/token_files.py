"""Token files: documents as compact blocks of token ids, in doc_id order.

Each block ranks its ids by frequency, so that common ids are small numbers.
A rank takes one to four bytes; its length stands in two bits of a separate
control byte that four ranks share.  Readers turn control bytes into lengths
with a lookup table, so a whole block is decoded without a loop.

Blocks are rows of a Parquet table: Spark commits whole files only, which makes
the writer safe against lost executors, and any store that Spark reads will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from credence.llm.texts import documents, id_and_text, slices
from credence.llm.word_cache import WordCache
from credence.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

#: Lengths of the four ranks that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)

#: Characters of distinct words that a task remembers.
REMEMBERED = 8_000_000
#: Bytes of text in a block. Common words are looked up once for each.
BLOCK_BYTES = 8 << 20


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Encode ids (unsigned 32-bit) as frequency table, control and data bytes."""
    if len(ids) and ids.max() < 1 << 20:
        count = np.bincount(ids)
        table, place = np.flatnonzero(count), ids
        count = count[table]
    else:
        table, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.zeros(int(place.max()) + 1 if len(place) else 0, "<u4")
    rank[table[order] if place is ids else order] = np.arange(len(order))
    ranks = rank[place]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    # No more bytes of each rank are looked at than the longest takes.
    width = int(extra.max(initial=0)) + 1
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :width][np.arange(width, dtype=np.uint8) <= extra[:, None]]
    return {"table": table[order].astype("<u4").tobytes(), "control": control.tobytes(),
            "data": data.tobytes()}


def unpack_ids(table: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``pack_ids`` encoded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    width = {1: 1, 2: 2}.get(int(lengths.max(initial=1)), 4)
    ranks = np.zeros((count, width), np.uint8)
    ranks[np.arange(width, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(table, "<u4")[ranks.view(f"<u{width}").ravel()]


class WordEncoder:
    """Encodes texts with a tokenizer file, each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # A byte-level token has one character for each byte.
        size = self.tokenizer.get_vocab_size()
        self.size = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.words = WordCache(self._encode_words, REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.words.encode_texts(texts)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        # Words that begin with a space can share one string, as no token spans
        # it; others, the first words of texts, are strings of their own.
        column = pa.array(words, pa.string())
        if not pc.all(pc.starts_with(column, " ")).as_py():
            return [ids.tobytes() for ids in self._ids(words)]
        out: list[bytes] = []
        lengths = pc.binary_length(column).to_numpy()
        for begin in range(0, len(words), 4096):
            ids = next(self._ids(["".join(words[begin:begin + 4096])]))
            ends = np.cumsum(self.size[ids])
            cuts = (4 * np.searchsorted(ends, np.cumsum(lengths[begin:begin + 4096])) + 4).tolist()
            whole = ids.tobytes()
            out += [whole[first:last] for first, last in zip([0, *cuts], cuts)]
        return out

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode documents, append ``end_id`` to each, and write blocks to ``path``.

    Blocks hold documents in ascending doc_id order, within a file and over the
    files (column ``part``).  A missing or empty text has the end id only.
    Rows without a doc_id come first; repeated ids follow each other.  A text of
    any length lies in one block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = T.StructType.fromDDL(f"part int, before long, doc_ids array<{key}>, n_tokens array<int>, "
                                  "`table` binary, control binary, data binary")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, limit=BLOCK_BYTES):
            ids = [x + end for x in _encoder(shared.value).encode(batch.column("text").to_pylist())]
            flat = np.frombuffer(b"".join(ids), "<u4")
            row = {"part": part, "before": before, "doc_ids": batch.column("doc_id").to_pylist(),
                   "n_tokens": [len(x) // 4 for x in ids], **pack_ids(flat)}
            before += len(flat)
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before.  ``ids_crc32`` is taken
    over the decoded ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row for each file, whatever the number of documents.
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size")
    ).orderBy("part").collect()
    starts = list(accumulate((row["size"] for row in sizes), initial=0))
    begin = {row["part"]: start for row, start in zip(sizes, starts)}
    key = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", key),
                           *T.StructType.fromDDL("start long, n_tokens long, ids_crc32 long")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                count = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(count)
                ids = unpack_ids(row["table"], row["control"], row["data"], int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], arrow.field(0).type),
                    pa.array(begin[row["part"]] + row["before"] + ends - count), pa.array(count),
                    pa.array([zlib.crc32(ids[4 * (e - n):4 * e])
                              for e, n in zip(ends.tolist(), row["n_tokens"])], pa.int64()),
                ], schema=arrow)

    return blocks.mapInArrow(run, schema)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer's definition; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and describe what reading them gives."""
    path = run_folder(spark, "token-files")
    write_token_files(documents(spark, base_dir), path, read_tokenizer())
    return read_token_files(spark, path)
