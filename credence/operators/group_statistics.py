"""Many statistics of each key at once.

Spark deals the rows out by key and sorts them; NumPy then summarises the keys
of a batch together.  A summary of rows merges with further summaries, so no key
is ever held whole: rows of a key with very many are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.sql import ident, literal
from credence.session import stored

#: A key with more rows is shared among ``SHARES`` tasks.
MOST_ROWS = 50_000
SHARES = 32


class Statistic(NamedTuple):
    """MIN, MAX, MEAN, VAR or SUM of the numbers that the SQL text ``of`` gives, or SIZE, the rows of a key.

    With ``categories``, ``of`` gives a text, and the numbers are 1 where it is the
    category at ``place`` (None: where it is missing) and 0 elsewhere.  LAST is 1 if
    something held in the row of greatest order: ``of`` is twice that order, plus 1
    where it held.  ``result`` is SQL text that changes the statistic.
    """
    kind: str
    of: str = ""
    categories: tuple[str, ...] | None = None
    place: int | None = None
    result: str = "{}"


class Summary(NamedTuple):
    """Summaries of groups of rows, a column each: one row per number, in ``counts`` one per category."""
    n: np.ndarray
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    counts: np.ndarray

    def merged(self, starts: np.ndarray) -> Summary:
        """Summaries of the runs of columns that begin at ``starts``."""
        def add(x):
            return np.add.reduceat(x, starts, axis=1)

        n, low = add(self.n), np.fmin.reduceat(self.low, starts, axis=1)
        sizes = np.diff(starts, append=self.n.shape[1])
        # Taken from the lowest value, equal numbers have a variance of exactly 0.
        above = np.where(self.n > 0, self.mean - np.repeat(low, sizes, axis=1), 0.0)
        mean = add(self.n * above) / np.maximum(n, 1)
        apart = above - np.repeat(mean, sizes, axis=1)
        return Summary(n, add(self.total), low, np.maximum.reduceat(self.high, starts, axis=1), low + mean,
                       add(self.squares + np.where(self.n > 0, self.n * apart * apart, 0.0)), add(self.counts))

    def picked(self, at) -> Summary:
        return Summary(*(x[:, at] for x in self))

    def joined(self, after: Summary) -> Summary:
        return Summary(*(np.concatenate(pair, axis=1) for pair in zip(self, after)))


def _runs(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Key and start of each run of equal keys; missing keys are equal."""
    runs = pc.run_end_encode(keys)
    return runs.values, np.concatenate([[0], runs.run_ends.to_numpy()[:-1]]).astype(np.int64)


def _lists(columns: np.ndarray, known: np.ndarray | None = None) -> pa.Array:
    """One list for each column."""
    width, count = columns.shape
    values = pa.array(columns.T.ravel(), pa.float64(), mask=None if known is None else ~known.T.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * width, pa.int32()), values)


def key_statistics(df: DataFrame, key: str, wanted: list[Statistic], name: str, rows: DataFrame | None = None) -> DataFrame:
    """One row per key with the statistics in the array ``name``.

    ``rows`` is a table with as many rows of each key as ``df``, if one is easier to count.
    """
    numbers = list(dict.fromkeys(s.of for s in wanted if s.of and s.categories is None))
    texts = list(dict.fromkeys((s.of, s.categories) for s in wanted if s.categories is not None))
    # Place of each text's first category among the counts; missing texts come last, then the number of rows.
    firsts = np.concatenate([[0], np.cumsum([len(categories) + 1 for _, categories in texts])]).astype(int)
    size = int(firsts[-1])
    at = {of: i for i, of in enumerate(numbers)}
    first_of = dict(zip(texts, firsts.tolist()))

    def of_rows(batch: pa.RecordBatch) -> Summary:
        count = batch.num_rows
        x, known = np.zeros((len(numbers), count)), np.zeros((len(numbers), count), dtype=bool)
        for i in range(len(numbers)):
            column = batch[f"n{i}"]
            known[i] = column.is_valid().to_numpy(zero_copy_only=False)
            x[i] = column.fill_null(0.0).to_numpy(zero_copy_only=False)
        counts = np.zeros((size + 1, count))
        for i, (_, categories) in enumerate(texts):
            place = batch[f"t{i}"].fill_null(len(categories) + 1).to_numpy(zero_copy_only=False)
            counts[firsts[i] + place - 1, np.arange(count)] = 1
        counts[size] = 1
        return Summary(known.astype(float), x, np.where(known, x, np.nan), np.where(known, x, -np.inf), x,
                       np.zeros_like(x), counts)

    def results(found: Summary) -> pa.Array:
        rows = found.counts[size]
        out, there = np.zeros((len(wanted), len(rows))), np.ones((len(wanted), len(rows)), dtype=bool)
        for i, s in enumerate(wanted):
            if s.kind == "SIZE":
                out[i] = rows
            elif s.categories is not None:
                ones = found.counts[first_of[s.of, s.categories] + (len(s.categories) if s.place is None else s.place)]
                if s.kind == "VAR":
                    there[i] = rows > 1
                    out[i] = ones * (rows - ones) / np.maximum(rows * (rows - 1), 1)
                else:
                    out[i] = {"MIN": ones == rows, "MAX": ones > 0, "MEAN": ones / rows, "SUM": ones}[s.kind]
            else:
                j = at[s.of]
                n = found.n[j]
                if s.kind == "SUM":
                    out[i] = found.total[j]
                elif s.kind == "LAST":
                    out[i] = np.where(n > 0, found.high[j], 0) % 2
                elif s.kind == "VAR":
                    there[i], out[i] = n > 1, found.squares[j] / np.maximum(n - 1, 1)
                else:
                    there[i] = n > 0
                    out[i] = {"MIN": found.low, "MAX": found.high}[s.kind][j] if s.kind != "MEAN" else \
                        found.total[j] / np.maximum(n, 1)
        return _lists(out, there)

    def packed(keys: pa.Array, found: Summary, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Statistics of whole keys; summaries of those that other tasks have too."""
        for part in (False, True):
            chosen = np.flatnonzero(shared == part)
            if len(chosen):
                some, none = found.picked(chosen), pa.nulls(len(chosen), pa.list_(pa.float64()))
                columns = [none, _lists(np.concatenate(some))] if part else [results(some), none]
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(chosen)), *columns], [key, name, "part"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            with np.errstate(all="ignore"):
                keys, starts = _runs(batch[key])
                shared = batch["share"].to_numpy(zero_copy_only=False)[starts] > 0
                found = of_rows(batch).merged(starts)
                if held is not None:
                    # The last key of a batch may go on in the next.
                    keys, starts = _runs(pa.concat_arrays([held[0], keys]))
                    found, shared = held[1].joined(found).merged(starts), np.append(held[2], shared)[starts]
                held = keys[-1:], found.picked(slice(-1, None)), shared[-1:]
                yield from packed(keys[:-1], found.picked(slice(0, -1)), shared[:-1])
        if held is not None:
            with np.errstate(all="ignore"):
                yield from packed(*held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([len(numbers)] * 6)
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            with np.errstate(all="ignore"):
                flat = batch["part"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T
                keys, found = batch[key], Summary(*np.split(flat, ends))
                if held is not None:
                    keys, found = pa.concat_arrays([held[0], keys]), held[1].joined(found)
                keys, starts = _runs(keys)
                found = found.merged(starts)
                held = keys[-1:], found.picked(slice(-1, None))
                if len(keys) > 1:
                    yield pa.RecordBatch.from_arrays([keys[:-1], results(found.picked(slice(0, -1)))], [key, name])
        if held is not None:
            with np.errstate(all="ignore"):
                yield pa.RecordBatch.from_arrays([held[0], results(held[1])], [key, name])

    # At most one key for every MOST_ROWS rows.
    many = [r[0] for r in (df if rows is None else rows).groupBy(key).count().where(F.col("count") > MOST_ROWS).collect()]
    share = "0"
    if many:
        named = ", ".join(literal(k) for k in many if k is not None) or "NULL"
        share = (f"IF(coalesce({ident(key)} IN ({named}), {literal(None in many)}), "
                 f"1 + pmod(xxhash64({', '.join(map(ident, df.columns))}), {SHARES}), 0)")
    inputs = df.selectExpr(
        ident(key), f"CAST({share} AS INT) AS share", *(f"CAST({of} AS DOUBLE) AS n{i}" for i, of in enumerate(numbers)),
        *(f"CAST(array_position(array({', '.join(map(literal, categories))}), {of}) AS INT) AS t{i}"
          if categories else f"CAST(NULL AS INT) AS t{i}" for i, (of, categories) in enumerate(texts)))
    arrays = T.ArrayType(T.DoubleType())
    schema = T.StructType([df.schema[key], T.StructField(name, arrays)])
    out = inputs.repartition(key, "share").sortWithinPartitions(key).mapInArrow(
        summarise, T.StructType([*schema.fields, T.StructField("part", arrays)]))
    if many:
        out = stored(out, "key-statistics")
        parts = out.where("part IS NOT NULL").select(key, "part").repartition(key).sortWithinPartitions(key)
        out = out.where("part IS NULL").select(key, name).unionByName(parts.mapInArrow(merge, schema))
    else:
        out = out.select(key, name)
    for text in sorted({s.result for s in wanted} - {"{}"}):
        places = ", ".join(literal(s.result == text) for s in wanted)
        changed = f"transform({ident(name)}, (x, i) -> IF(element_at(array({places}), i + 1), {text.format('x')}, x))"
        out = out.selectExpr(ident(key), f"{changed} AS {ident(name)}")
    return out
