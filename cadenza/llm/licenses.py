"""Licence notices in documents, found by a trained paragraph classifier and confirmed against templates.

A paragraph goes on until a line without words, so notices may be wrapped and stand behind comment marks. Windows of
about a notice's length run over it, whatever its own length. Their words and pairs of words weigh for each licence
family in a sparse logistic regression, trained on variations of known notices against passages of the corpus.
Probabilities are calibrated by a temperature on passages left out of the training; below a threshold the licence is
unknown. A prediction counts only if the window also holds most of the words of one of the family's templates, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import Texts, batch_texts, mix, word_hashes

BUCKETS = 1 << 16
SAMPLE = 200  # documents whose paragraphs serve as examples without a licence, at most
PASSAGES = 5000  # of these documents, at most
UNKNOWN = "unknown"

# Usual notices of common licences. Each family also has its line in the notation of SPDX.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This file is distributed under the terms of the Apache License 2.0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "Licensed under the AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-ND": ("Licensed under CC BY-ND 4.0.", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC0": ("Released under CC0 1.0 Universal.", "Dedicated to the public domain under CC0."),
}
TEMPLATES = {family: (*notices, f"SPDX-License-Identifier: {family}") for family, notices in NOTICES.items()}

# Related licences differ in a few words. A notice that holds these is of the family with just these, whatever else it says.
TELLING = {
    "lesser": "L", "lgpl": "L", "affero": "A", "agpl": "A", "sharealike": "SA", "sa": "SA",
    "noncommercial": "NC", "nc": "NC", "noderivatives": "ND", "noderivs": "ND", "nd": "ND",
}
RELATED = (
    {"": "GPL", "L": "LGPL", "A": "AGPL"},
    {"": "CC-BY", "SA": "CC-BY-SA", "ND": "CC-BY-ND", "NC": "CC-BY-NC", "NC SA": "CC-BY-NC-SA", "NC ND": "CC-BY-NC-ND"},
)
FAMILIES = (UNKNOWN, *TEMPLATES)
WINDOWS = (5, 8, 12, 18)  # words; each template fits one of them with at most five other words
GROUP = 1 << 18  # bytes of short texts that are searched together

# Bytes of words: letters, digits and all of other scripts. Everything else parts them.
_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Model(NamedTuple):
    """``weights`` by feature bucket and family, and the ``bias`` of each family, both divided by the temperature."""

    weights: np.ndarray
    bias: np.ndarray


class Words(NamedTuple):
    """The words of a text: bounds, number of the line, buckets of each word and of each pair of adjacent words, and
    the bounds of paragraphs, counted in words."""

    starts: np.ndarray
    ends: np.ndarray
    line: np.ndarray
    single: np.ndarray
    pairs: np.ndarray
    paragraphs: np.ndarray


def split_words(text: bytes) -> Words:
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _WORD[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = word_hashes(data, starts, ends)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    single, pairs = ((x >> np.uint64(48)).astype(np.int64) for x in (words, mix(words[:-1] * np.uint64(3) + words[1:])))
    return Words(starts, ends, line, single, pairs, np.array([0, *(np.flatnonzero(np.diff(line) > 1) + 1), len(words)]))


def likely_windows(words: Words, model: Model) -> Iterator[tuple[int, int, int, float]]:
    """Windows that are likelier a notice than not: first word, word after the last, family and its probability.

    A window's features count by their mean. A paragraph shorter than a window is one as a whole.
    """
    count = len(words.single)
    if not count:
        return
    single = np.cumsum(model.weights[words.single], axis=0)
    pairs = np.zeros_like(single)
    np.cumsum(model.weights[words.pairs], axis=0, out=pairs[1:])
    upto, before = single + pairs, pairs - model.weights[words.single] + single
    first, after = words.paragraphs[:-1], words.paragraphs[1:]
    last = np.repeat(after, after - first)
    for shorter, size in zip((0, *WINDOWS), WINDOWS, strict=False):
        whole = (after - first > shorter) & (after - first < size)
        full = np.flatnonzero(np.arange(count) + size <= last)
        begin, end = np.concatenate([full, first[whole]]), np.concatenate([full + size, after[whole]])
        odds = (upto[end - 1] - before[begin]) / (2 * (end - begin) - 1)[:, None] + model.bias
        some = np.flatnonzero(odds[:, 1:].max(axis=1) > odds[:, 0] - np.log(len(FAMILIES)))
        chances = softmax(odds[some])
        some, chances = some[chances[:, 0] < 0.5], chances[chances[:, 0] < 0.5, 1:]
        yield from zip(begin[some].tolist(), end[some].tolist(), (chances.argmax(axis=1) + 1).tolist(), chances.max(axis=1).tolist(), strict=True)


def softmax(odds: np.ndarray) -> np.ndarray:
    powers = np.exp(odds - odds.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(plain: list[bytes], copies: int = 60, epochs: int = 30, rate: float = 20.0, seed: int = 5) -> Model:
    """Fit to variations of the templates and to passages of ``plain`` lines, which hold no licence notice."""
    random = np.random.default_rng(seed)
    filler = [w for text in plain[:2000] for w in text.split()[:8]] or [b"text"]
    passages = []
    for words in map(bytes.split, plain):
        at = 0
        while at < len(words):
            size = int(random.integers(WINDOWS[0], WINDOWS[-1] + 1))
            passages.append(b" ".join(words[at : at + size]))
            at += size
    examples = [(passages[i], 0) for i in random.permutation(len(passages))[:PASSAGES]]
    for family, templates in enumerate(TEMPLATES.values(), 1):
        for words in (t.encode().split() for t in templates):
            for n in range(copies):
                kept = [w for w in words if n == 0 or random.random() > 0.05]
                more = [filler[i] for i in random.integers(len(filler), size=random.integers(0, 6) if n else 0)]
                examples.append((b" ".join([*kept, *more] if random.random() < 0.5 else [*more, *kept]), family))
            # The same words out of order are no notice.
            examples += [(b" ".join(random.permutation(words).tolist()), 0) for _ in range(copies // 10)]
    rows = [(np.unique(np.concatenate(split_words(text)[3:5])), family) for text, family in examples]
    rows = [r for r in rows if len(r[0])]
    apart = random.random(len(rows)) < 0.2
    weights, bias = np.zeros((BUCKETS, len(FAMILIES))), np.zeros(len(FAMILIES))
    training = np.flatnonzero(~apart)
    for epoch in range(epochs):
        for at in random.permutation(training):
            buckets, family = rows[at]
            change = -softmax((weights[buckets].mean(axis=0) + bias)[None])[0]
            change[family] += 1
            if change[family] > 0.01:
                weights[buckets] += rate / (1 + epoch) * change / np.sqrt(len(buckets))
                bias += 0.1 / (1 + epoch) * change
    held = [rows[i] for i in np.flatnonzero(apart)]
    odds, families = np.array([weights[b].mean(axis=0) + bias for b, _ in held]), np.array([f for _, f in held])
    loss = lambda heat: -np.log(softmax(odds / heat)[np.arange(len(held)), families] + 1e-12).mean()
    heat = min(np.geomspace(0.25, 16, 25), key=loss)
    return Model(weights / heat, bias / heat)


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


_TELLING = {word.encode() for word in TELLING}
_TEMPLATE_WORDS = {family: [plain_words(t) for t in templates] for family, templates in TEMPLATES.items()}


def template_share(words: list[str], family: str, least: float = 0.0) -> tuple[float, int, int]:
    """The largest share of a template's words, of the family, that ``words`` hold in their order, and the bounds of
    these words. Templates of which they hold less than ``least`` in any order are passed over."""
    best, held, unit = (0.0, 0, 0), set(words), len(words) + 1
    for template in _TEMPLATE_WORDS[family]:
        if sum(w in held for w in template) < least * len(template):
            continue
        # Longest common subsequence, a row at a time; each entry is its length in units, plus where it starts.
        lengths, end = [0] * (len(template) + 1), 0
        for at, word in enumerate(words):
            corner, full = at, lengths[-1]
            for i, expected in enumerate(template, 1):
                corner, lengths[i] = lengths[i], (corner if corner >= unit else at) + unit if word == expected else max(lengths[i], lengths[i - 1])
            if lengths[-1] > full:
                end = at + 1
        length, start = divmod(lengths[-1], unit)
        best = max(best, (length / len(template), start, end))
    return best


def exact_family(family: str, words: list[str]) -> str:
    """The family among the relatives of ``family`` that the telling ``words`` of a notice name."""
    for relatives in RELATED:
        if family in relatives.values():
            return relatives.get(" ".join(sorted({TELLING[w] for w in words if w in TELLING})), UNKNOWN)
    return family


def find_notices(texts: Texts, model: Model, threshold: float, share: float) -> list[tuple[int, int, str, float, float]]:
    """Number of the text, line, family, probability and template share of each notice, in order.

    Of overlapping windows the one that holds most of a template counts.
    """
    text = b"\n\n".join(texts)  # an empty line parts the texts
    words, found = split_words(text), []
    for begin, end, family, chance in likely_windows(words, model):
        # Signs of other scripts may part a word further.
        while end < len(words.single) and end not in words.paragraphs and text[words.starts[end] : words.ends[end]].lower() in _TELLING:
            end += 1  # what tells the licence apart may follow the window
        parts = [(part, at) for at in range(begin, end)
                 for part in plain_words(text[words.starts[at] : words.ends[at]].decode("utf-8", "replace"))]
        heard, name = [part for part, _ in parts], FAMILIES[family]
        held, start, stop = template_share(heard, name, share / 2)
        if held and held >= share / 2:
            while stop < len(heard) and heard[stop] in TELLING:
                stop += 1
            exact = exact_family(name, heard[start:stop])
            if exact not in (name, UNKNOWN):
                held, start, stop = max(template_share(heard, exact), (share / 2, start, stop))
            sure = chance >= threshold and held >= share and exact != UNKNOWN
            found.append((sure, held, chance, parts[start][1], parts[stop - 1][1] + 1, exact))
    taken, notices = np.zeros(len(words.line), dtype=bool), []
    first_lines = np.cumsum([0, *(t.count(b"\n") + 2 for t in texts[:-1])])
    for sure, held, chance, start, stop, family in sorted(found, key=lambda f: (-f[0], -f[1], -f[2], f[3])):
        low, high = start, stop
        if not sure:  # what surrounds a notice belongs to it
            paragraph = np.searchsorted(words.paragraphs, start, side="right")
            low = max(start - WINDOWS[-1], words.paragraphs[paragraph - 1])
            high = min(stop + WINDOWS[-1], words.paragraphs[paragraph])
        if not taken[low:high].any():
            taken[start:stop] = True
            at = int(np.searchsorted(first_lines, words.line[start], side="right")) - 1
            notices.append((at, int(words.line[start] - first_lines[at]), family if sure else UNKNOWN, chance, held))
    return sorted(notices)


def text_groups(texts: Texts) -> Iterator[tuple[int, Texts]]:
    """Consecutive texts of about ``GROUP`` bytes together, and the number of the first."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > GROUP:
            yield first, texts[first:at]
            first, size = at, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


def fit(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Train with passages of the ``sample`` documents whose ids hash lowest as examples without a licence.

    Lines that name a licence are left out of these.
    """
    rows = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
    least = rows.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample).distinct()
    texts = [r[0] for r in rows.join(F.broadcast(least), id_col).orderBy(F.xxhash64(id_col), text_col).select(text_col).limit(sample).collect()]
    named = re.compile(r"licen[cs]e|copyright|creative commons|public domain", re.IGNORECASE)
    return train([line.encode() for text in texts for line in text.split("\n") if line.strip() and not named.search(line)])


def find_licenses(docs: DataFrame, model: Model, threshold: float = 0.5, share: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: id, ``paragraph`` (the line where it begins, from 0), ``license`` (the family),
    ``probability`` and ``template_share``.

    A passage that is likelier a notice than not, but stays below ``threshold`` or ``share`` (of a template's
    words), has the licence ``unknown``; with less than half of ``share`` it is no notice. Null and empty texts
    return nothing; repeated rows are scanned each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [id_col, "paragraph", "license", "probability", "template_share"]
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            found = [(first + at, *notice) for first, texts in text_groups(batch_texts(batch.column(1)))
                     for at, *notice in find_notices(texts, shared.value, threshold, share)]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(columns[0], type=pa.int64())), pa.array(columns[1], type=pa.int64()),
                pa.array(columns[2], type=pa.string()), *(pa.array(c, type=pa.float64()) for c in columns[3:]),
            ], names=names)

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, paragraph long, license string, probability double, template_share double")
