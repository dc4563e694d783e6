"""Language of documents by Bloom filters that answer for all languages at once.

Each slot of the filter holds one bit for each language. The n-grams that are common in a language set its bit in a few
slots; the AND of an n-gram's slots then names all languages that have it. A document counts, for each language, how
many of its n-grams that language has. The expected number of false hits is taken off, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadenza.llm.texts import gram_hashes, mix, small_batches
from cadenza.session import cut_lineage

UNKNOWN = "und"
GRAM = 4  # bytes of an n-gram, word ends included
SHARE = 0.02  # of a language's training documents that must have an n-gram
SAMPLE = 1000  # documents of a language that are learned from, at most
HASHES = 3  # slots of an n-gram
SLOTS_PER_GRAM = 8  # keeps the filter sparse
CHUNK = 1 << 22  # bytes of text that are looked up at once


class Model(NamedTuple):
    """``slots``: a bit for each language, in as many columns as their number needs; ``chance``: how likely an n-gram
    that a language doesn't have seems to be one of it."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def plain_letters(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts in lower case with a single space for whatever parts their words, and whether each has a letter."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    words = pc.replace_substring_regex(pc.utf8_lower(pc.utf8_normalize(texts, "NFC")), r"[^\p{L}\p{M}]+", " ")
    none, space = pa.scalar("", words.type), pa.scalar(" ", words.type)
    return pc.binary_join_element_wise(none, pc.utf8_trim(words, " "), none, space), lettered


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slots_of(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram in a filter of ``size`` slots, a power of two."""
    step = mix(hashes) | np.uint64(1)
    for _ in range(HASHES):
        hashes = hashes + step
        yield (hashes >> np.uint64(20)).astype(np.int64) & (size - 1)


def build_filter(languages: list[str], grams: dict[str, np.ndarray]) -> Model:
    """A filter that holds the n-gram hashes of each language."""
    size = 1 << int(max((len(g) for g in grams.values()), default=1) * SLOTS_PER_GRAM).bit_length()
    slots = np.zeros((-(-len(languages) // 64), size), dtype=np.uint64)
    filled = np.zeros(len(languages))
    for i, language in enumerate(languages):
        taken = np.zeros(size, dtype=bool)
        for places in slots_of(grams[language], size):
            taken[places] = True
        slots[i // 64, taken] |= np.uint64(1 << i % 64)
        filled[i] = taken.mean()
    return Model(languages, slots, filled**HASHES)


def fit(docs: DataFrame, sample: int = SAMPLE, share: float = SHARE) -> Model:
    """Learn the n-grams that at least a ``share`` of a language's documents have (``docs``: doc_id, text, lang).

    About ``sample`` documents of each language are read, those whose ids hash lowest, or all if there are fewer. Rows
    without an id, text or language are left out. Without any other row every text is of unknown language.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, 1), dtype=np.uint64), np.zeros(0))
    parts = docs.sparkSession.createDataFrame([(k, sample / n) for k, n in sizes.items()], "lang string, part double")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53)
    chosen = docs.join(F.broadcast(parts), "lang").where(place < F.col("part")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(plain_letters(batch.column(1))[0])
            found: dict[str, list[np.ndarray]] = {}
            for language, start, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                found.setdefault(language, []).append(np.unique(gram_hashes(data[start:end], GRAM)))
            for language, lists in found.items():
                grams, docs = np.unique(np.concatenate([*lists, np.zeros(1, dtype=np.uint64)]), return_counts=True)
                # Hash 0 stands for the document itself; n-grams that hash to it are lost, one in 2 ** 64.
                docs[0] = len(lists)
                yield pa.record_batch({"lang": [language] * len(grams), "gram": grams.view(np.int64), "docs": docs})

    counts = chosen.mapInArrow(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    counts = cut_lineage(counts)
    read = counts.where("gram = 0").select("lang", F.col("docs").alias("read"))
    common = counts.where("gram <> 0").join(F.broadcast(read), "lang").where(F.col("docs") >= share * F.col("read"))
    table = common.select("lang", "gram").toArrow()
    # The commonest language comes first, so it gets the texts that tell nothing.
    languages, names = sorted(sizes, key=lambda k: (-sizes[k], k)), np.array(table["lang"].to_pylist(), dtype=object)
    grams = table["gram"].to_numpy().view(np.uint64)
    return build_filter(languages, {k: grams[names == k] for k in languages})


def hits(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per plain text, the number of its n-grams that each language seems to have, and the number of all."""
    data, ends = text_bytes(texts)
    found = np.zeros((len(model.languages), len(texts)))
    for start in range(0, len(data), CHUNK):
        hashes = gram_hashes(data[start : start + CHUNK + GRAM - 1], GRAM)
        if not len(hashes):
            break
        places = list(slots_of(hashes, model.slots.shape[1]))
        first, last = np.searchsorted(ends, [start, start + len(hashes) - 1], side="right") - 1
        starts = np.maximum(ends[first : last + 1] - start, 0)
        # N-grams that run on into the next text don't count.
        across = (ends[first + 1 : last + 2, None] - start - np.arange(1, GRAM)).ravel()
        across = across[(across >= 0) & (across < len(hashes))]
        for word, slots in enumerate(model.slots):
            known = slots[places[0]]
            for more in places[1:]:
                known &= slots[more]
            known[across] = 0
            for i in range(word * 64, min(word * 64 + 64, len(model.languages))):
                bits = ((known >> np.uint64(i % 64)) & np.uint64(1)).astype(np.uint8)
                found[i, first : last + 1] += np.add.reduceat(bits, starts, dtype=np.int64)
    return found, np.maximum(np.diff(ends) - GRAM + 1, 0)


def detect(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share in the hits of all languages."""
    plain, lettered = plain_letters(texts)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    found, total = hits(model, plain)
    true = np.maximum(found - total * model.chance[:, None], 0) / (1 - model.chance[:, None])
    best, top = true.argmax(axis=0), true.max(axis=0)
    score = np.where(lettered & (top > 0), top / np.maximum(true.sum(axis=0), 1e-9), 0.0)
    return [model.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)], score


def predict_language(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``lang_pred`` (a language of the model) and ``score`` (0 to 1: its share in all hits).

    Null texts and those without any letter are ``und``, with score 0. A text without a known n-gram gets the
    commonest language and score 0. Repeated rows are answered each; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([docs.schema[id_col], *StructType.fromDDL("lang_pred string, score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, score = detect(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, type=pa.string()), pa.array(score)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
