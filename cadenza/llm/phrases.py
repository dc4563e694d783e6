"""Fingerprints of texts by their Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest string not yet in its dictionary. Texts that compress well with
each other share many phrases, so the overlap of phrase sets measures that likeness. A fingerprint keeps the
smallest hashes of the set: the overlap of two fingerprints estimates that of the sets, exactly for short texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cadenza.llm.texts import word_hashes

SMALLEST = 128  # hashes that a fingerprint keeps


def phrase_ends(text: str) -> list[int]:
    """Where the phrases of a text end; a rest that repeats an earlier phrase makes none."""
    seen, phrase, ends = set(), "", []
    for end, letter in enumerate(text, 1):
        phrase += letter
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            phrase = ""
    return ends


def smallest_hashes(text: str) -> np.ndarray:
    """The smallest distinct 32-bit hashes of a text's phrases, in order."""
    ends = np.array(phrase_ends(text), dtype=np.int64)
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    hashes = word_hashes(letters, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if len(ends) else ends
    return np.unique((hashes.astype(np.uint64) >> np.uint64(32)).astype(np.uint32))[:SMALLEST]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among those of either text; 1 for two empty texts."""
    either = np.union1d(a, b)[:SMALLEST]
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(either, both, assume_unique=True).mean()) if len(either) else 1.0


def compare_texts(rows: DataFrame, keep: list[str], text_col: str, others: list[str]) -> DataFrame:
    """Per row: the ``keep`` columns, ``fingerprint`` of the text, and for each other text column X
    ``X_fingerprint`` and ``near_X``, the likeness (0 to 1) of its fingerprint to the text's.

    Fingerprints are hex strings; equal texts have equal ones, null and empty texts an empty one, which is like
    nothing but another empty one. With no ``others`` this just fingerprints a table.
    """
    added = ["fingerprint string", *(f"`{x}_fingerprint` string, `near_{x}` double" for x in others)]
    schema = StructType([*(rows.schema[c] for c in keep), *StructType.fromDDL(", ".join(added))])

    def run(batches):
        hashes = lru_cache(maxsize=8)(smallest_hashes)  # a text often recurs in the next row's columns
        for batch in batches:
            columns = [[] for _ in range(1 + 2 * len(others))]
            for text, *rest in zip(*batch.columns[len(keep) :], strict=True):
                own = hashes(text.as_py() or "")
                values = [own.astype(">u4").tobytes().hex()]
                for other in rest:
                    found = hashes(other.as_py() or "")
                    values += [found.astype(">u4").tobytes().hex(), likeness(own, found)]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            arrays = [pa.array(c, type=pa.float64() if i and i % 2 == 0 else pa.string()) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names=schema.names)

    return rows.select(*keep, text_col, *others).mapInArrow(run, schema)
