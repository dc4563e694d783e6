import random

from pyspark.sql import functions as F

from cadenza.llm import licenses, quality, toxicity
from tests.llm.rows import no_documents, odd_documents, sentence


def labelled(spark, spoil):
    """Documents with ids from 1000 on, each second one spoilt, and their labels."""
    rows = [(i, spoil(sentence(i, 80), i) if i % 2 else sentence(i, 80), None, None, 1, None) for i in range(1000, 1400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000, 1400)] + [(None, 1), (1000, None), (5, 0)], "doc_id long, label int")
    return odd_documents(spark, rows), labels


def accuracy(scored, threshold=0.5):
    rows = scored.where("doc_id >= 1200").collect()
    return sum((r.score >= threshold) == r.doc_id % 2 for r in rows) / len(rows)


def test_quality_learns_from_half_and_tells_the_other(spark):
    docs, labels = labelled(spark, lambda text, i: text.replace(" ", " ## "))
    model = quality.fit(docs, labels.where("doc_id < 1200"))
    scored = quality.score_quality(docs, model)
    assert accuracy(scored) > 0.95
    assert scored.count() == docs.count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    kept = quality.keep_quality(docs, model, 0.5)
    assert kept.schema == docs.schema
    assert kept.count() == scored.where("score >= 0.5").count()
    none = quality.fit(no_documents(spark), labels)
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(no_documents(spark), model).count() == 0


def insult(text, i):
    # "blorfhead" and its disguised form are words made up for the test.
    words = text.split()
    words[i % 50] = random.Random(i).choice(["blorfhead", "Blorfheads!", "bl0rfhead"])
    return " ".join(words)


def test_toxicity_learns_its_lexicon(spark):
    docs, labels = labelled(spark, insult)
    model = toxicity.fit(docs, labels.where("doc_id < 1200"))
    scored = toxicity.score_toxicity(docs, model)
    assert accuracy(scored) > 0.95
    assert scored.count() == docs.count()
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert kept.count() == scored.where("score < 0.5").count()
    none = toxicity.fit(no_documents(spark), labels)
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def test_licences_are_found_and_other_paragraphs_left(spark):
    notices = {
        2000: "Licensed under the Apache License, Version 2.0.",
        2001: "This work is licensed under the GNU General Public License, version 3.",
        2002: "Copyright of the made-up authors. Released under the MIT License.",
    }
    rows = [(i, f"{sentence(i, 20)}\n{notice}\n{sentence(i + 9, 20)}", None, None, 1, None) for i, notice in notices.items()]
    rows.append((2003, "A driver must carry a license\nwork under the version of public", None, None, 1, None))
    docs = odd_documents(spark, rows)
    found = licenses.find_licenses(docs, licenses.fit(docs))
    known = {(r.doc_id, r.paragraph, r.license) for r in found.where(F.col("license") != "unknown").collect()}
    assert known == {(2000, 1, "Apache-2.0"), (2001, 1, "GPL"), (2002, 1, "MIT")}
    assert licenses.find_licenses(no_documents(spark), licenses.fit(no_documents(spark))).count() == 0


def test_notices_inside_long_lines_are_found(spark):
    inner = f"{sentence(1, 400)} Licensed under the Apache License, Version 2.0. {sentence(2, 400)} Released under the MIT License. {sentence(3, 90)}"
    docs = odd_documents(spark, [(2000, inner, None, None, 1, None)])
    found = licenses.find_licenses(docs, licenses.fit(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.license) for r in found) == [(2000, 0, "Apache-2.0"), (2000, 0, "MIT")]


def test_wrapped_notices_are_found(spark):
    # Documents made up for the test around usual source headers.
    gpl = ("# This program is free software; you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation.\n#\n")
    bsd = (" * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions\n * are met:\n")
    rows = [(2000, f"{gpl}{sentence(4, 50)}", None, None, 1, None), (2001, f"/*\n{bsd} */\n{sentence(5, 50)}", None, None, 1, None)]
    docs = odd_documents(spark, rows)
    found = licenses.find_licenses(docs, licenses.fit(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.license) for r in found) == [(2000, 0, "GPL"), (2001, 1, "BSD")]


HEADERS = {  # usual source headers and footers
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
            "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
               "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies.",
    "CC-BY": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-SA": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-ND": "This work is licensed under CC BY-ND 4.0.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
    "MIT": "SPDX-License-Identifier: MIT",
}
MARKS = {"GPL": "GPL-3.0-only", "LGPL": "LGPL-2.1-or-later", "Apache-2.0": "Apache-2.0", "CC-BY-NC-SA": "CC-BY-NC-SA-4.0", "BSD": "BSD-3-Clause"}


def test_related_licences_are_told_apart(spark):
    texts = [*HEADERS.items(), *((family, f"// SPDX-License-Identifier: {mark}") for family, mark in MARKS.items())]
    rows = [(2000 + i, f"{sentence(i, 30)}\n\n{text}\n\n{sentence(i + 50, 30)}", None, None, 1, None) for i, (_, text) in enumerate(texts)]
    docs = odd_documents(spark, rows)
    found = licenses.find_licenses(docs, licenses.fit(docs)).where(F.col("license") != "unknown").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(2000 + i, family) for i, (family, _) in enumerate(texts)]
