"""Reading the text tables, and Arrow views of text columns inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from credence.sources.tables import table_path

#: A task works on so many bytes of text at a time, unless one text is longer.
SLICE_BYTES = 2 << 20


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels of some documents: doc_id, quality and toxic."""
    return spark.read.parquet(table_path(base_dir, "labels"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; a missing text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
            end = max(begin + 1, min(end, batch.num_rows))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind a string column, and where each text begins.

    Nothing is copied.  Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    where = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, where.astype(np.int64)


def raw_texts(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """One result row per document, computed from its whole text.

    ``work`` takes a record batch of doc_id and text and returns the columns
    of ``schema`` after doc_id, each as long as the batch.
    """
    fields = T.StructType.fromDDL(schema)
    key = docs.schema["doc_id"].dataType
    full = T.StructType([T.StructField("doc_id", key), *fields])
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = work(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(columns[f.name], f.type) for f in list(arrow)[1:])],
                schema=arrow)

    return id_and_text(docs).mapInArrow(run, full)
