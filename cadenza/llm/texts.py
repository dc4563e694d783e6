"""What the document operators share: Arrow passes over whole texts, folds by id, and vectorised text hashes.

Texts reach Python as UTF-8 bytes, a batch of rows at a time; a null text counts as empty. Passes keep no
state between tasks, so a lost executor only repeats its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

Texts = list[bytes]


def in_fold(id_col: str, parts: int, part: int) -> Column:
    """True where crc32 of the id, as text, leaves ``part`` modulo ``parts``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def batch_texts(column: pa.Array) -> Texts:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that the words of few texts are in memory together."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(docs: DataFrame, keep: list[str], text_col: str, results: str,
              start: Callable[[], Callable[[Texts], list]]) -> DataFrame:
    """One row per document: the ``keep`` columns and the ``results`` columns (a DDL string).

    ``start`` runs once per task and returns the function that turns a batch of texts into one array or
    list per result column.
    """
    added = StructType.fromDDL(results)
    schema = StructType([docs.schema[c] for c in keep] + [StructField(f.name, f.dataType) for f in added])
    kinds = [pa.string() if f.dataType.typeName() == "string" else None for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in small_batches(batches):
            columns = compute(batch_texts(batch.column(len(keep))))
            arrays = [pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names=schema.names)

    return docs.select(*keep, text_col).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text_col: str, start: Callable[[], Callable[[Texts], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose texts the started function returns true."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = start()
        for batch in batches:
            yield batch.filter(pa.array(accept(batch_texts(batch.column(at))), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


class Memo(dict):
    """A cache of ``function`` by argument that starts afresh when it holds ``limit`` entries."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _ODD ** np.arange(1, 257, dtype=np.uint64)  # weights of a byte by its place in a word


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words (runs without ASCII white space) in an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; words must not overlap and be in order."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(first)) - first
    letters = data[np.repeat(starts, lengths) + place].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * _PLACES[place & 255], np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    n = len(data) - size + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += data[k : k + n] * _PLACES[k]
    return mix(total)
