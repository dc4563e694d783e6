"""Places of rows within their groups, and passes over groups in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.session import cut_lineage


def number_rows(rows: DataFrame, group: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0, within its ``group`` in the given order.

    Rows are sorted by group and order across all tasks, so a group of any size is split. The counts that carry on
    from one task to the next are two small rows for each task. Rows that tie may take each other's places.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group.asc_nulls_first(), *order]
    ranged = cut_lineage(rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("__group", F.xxhash64(group)))
    at = len(ranged.columns) - 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The group that a task begins with and the one that it ends with, and how many rows of each it has."""
        first, first_rows, last, last_rows = None, 0, None, 0
        for batch in batches:
            groups = batch.column(0).to_numpy()
            if not len(groups):
                continue
            first = groups[0] if first is None else first
            first_rows += int((groups == first).sum())
            same = int((groups == groups[-1]).sum())
            last, last_rows = groups[-1], same + (last_rows if groups[-1] == last else 0)
        if first is not None:
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "first": [first], "first_rows": [first_rows],
                                   "last": [last], "last_rows": [last_rows]})

    found = ranged.select("__group").mapInArrow(runs, "part long, first long, first_rows long, last long, last_rows long").collect()
    offsets, open_group, before = {}, None, 0
    for part, first, first_rows, last, last_rows in sorted(found):
        offsets[part] = before if first == open_group else 0
        before = last_rows + (offsets[part] if first == last else 0)
        open_group = last
    schema = StructType([*ranged.schema[:at], StructField(name, LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        for batch in batches:
            groups = batch.column(at).to_numpy()
            if not len(groups):
                continue
            if last is None:
                last, place = groups[0], offsets[TaskContext.get().partitionId()]
            new = np.flatnonzero(np.concatenate([[groups[0] != last], groups[1:] != groups[:-1]]))
            places = np.arange(len(groups)) + place
            if len(new):
                starts = np.repeat(new, np.diff([*new, len(groups)]))
                places[new[0]:] = np.arange(new[0], len(groups)) - starts
            last, place = groups[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(places, type=pa.int64())], names=schema.names)

    return ranged.mapInArrow(number, schema)


def map_groups(rows: DataFrame, keys: list[str], order: list[str], schema: str | StructType,
               compute: Callable[[tuple, Iterator[dict]], Iterator[tuple]], rows_at_once: int = 2000) -> DataFrame:
    """``compute`` gets a group's keys and its rows in order, one by one, and yields rows of ``schema``."""
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    types = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for at in range(0, batch.num_rows, rows_at_once)
                   for row in batch.slice(at, rows_at_once).to_pylist())
        held = []
        for key, group in groupby(records, key=itemgetter(*keys) if len(keys) > 1 else lambda r: (r[keys[0]],)):
            for found in compute(key, group):
                held.append(found)
                if len(held) == rows_at_once:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types.types)], schema=types)
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types.types)], schema=types)

    return sorted_rows.mapInArrow(run, schema)
