from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from cadenza.llm.manifest import build_manifest, folded, leaf_digest, proof_digest
from tests.llm.rows import no_documents, odd_documents, sentence

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def build_tree(leaves):
    """The root, and the digests beside each leaf's way to it."""
    beside, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            start = place // 3 * 3
            beside[i] += level[start:place] + level[place + 1 : start + 3]
            places[i] = place // 3
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], beside


def expected(rows):
    def source(row):
        return (row.source is not None, row.source or "")

    trees = []
    for _, group in groupby(sorted(rows, key=source), key=source):
        leaves = sorted((r.doc_id is not None, r.doc_id or 0, leaf_of(*(r[f] for f in FIELDS))) for r in group)
        trees.append((leaves, *build_tree([leaf for *_, leaf in leaves])))
    root, above = build_tree([subroot for _, subroot, _ in trees])
    return sorted((doc_id, leaf, subroot, root, digest(*beside, *top))
                  for (leaves, subroot, proofs), top in zip(trees, above)
                  for (_, doc_id, leaf), beside in zip(leaves, proofs))


def test_manifest_equals_plain_trees(spark):
    more = [(i, sentence(i, 5), "en", "big", 1, "x") for i in range(100, 400)]
    docs = odd_documents(spark, more).withColumns({"tree": F.lit(1), "place": F.lit("x"), "digest": F.lit(None).cast("int")})
    want = expected(docs.collect())
    for levels in (2, 7):  # blocks of 9 leaves and of 2187
        found = build_manifest(docs, FIELDS, keep=("doc_id",), levels=levels)
        got = found.withColumns({"beside": proof_digest(F.col("proof")), "way": folded(F.col("leaf"), F.col("proof"))}).collect()
        assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.beside) for r in got) == want
        assert all(r.way == r.root for r in got)


def test_changed_documents_are_told(spark):
    docs = odd_documents(spark).withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    found = build_manifest(docs.withColumn("now", leaf_digest("doc_id", "lang", "now")), FIELDS, keep=("doc_id", "now"))
    wrong = found.where(folded(F.col("now"), F.col("proof")) != F.col("root"))
    assert {r.doc_id for r in wrong.collect()} == {2, 4, 6, *range(10, 40, 2)}


def test_small_tables(spark):
    assert build_manifest(no_documents(spark), FIELDS).count() == 0
    only = build_manifest(odd_documents(spark).where("doc_id = 2"), FIELDS).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
