import numpy as np
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import components, near_vectors, simhash
from tests.llm.rows import no_documents, odd_documents, sentence


def smallest_reachable(n, linked):
    """The smallest member reachable from each of ``n``, by repeated passes over all links."""
    least = list(range(n))
    while True:
        before = list(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two  three four five two".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(b"One two  three\nfour five two ", 4) == expected
    assert simhash.fingerprint(b"One two", 4) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 4) == 0


def test_trie_join_finds_the_components_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64), axis=1)
    bits = np.unique(np.concatenate([centres, rng.choice(centres, 400) ^ flips, rng.integers(0, 2**63, 300, dtype=np.uint64)]))
    pairs = [(i, j) for i in range(len(bits)) for j in range(i) if np.bitwise_count(bits[i] ^ bits[j]) <= 4]
    expected = smallest_reachable(len(bits), pairs)
    rows = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    for blocks in (5, 6):
        links = simhash.near_links(rows, 4, blocks)
        at = {int(b): i for i, b in enumerate(bits.view(np.int64))}
        assert smallest_reachable(len(bits), [(at[r.a], at[r.b]) for r in links.collect()]) == expected


def test_near_documents_and_what_stays(spark):
    docs = odd_documents(spark)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {(r.doc_id, r.component_id) for r in found}
    assert {(1, 1), (2, 1), (3, 1), (6, 6), (7, 6)} <= groups  # texts without words are alike, case is ignored
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert 2 not in ids and 7 not in ids and ids.count(6) == 2 and ids.count(None) == 2  # ids repeat, texts differ
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
    assert simhash.drop_near_duplicates(no_documents(spark)).count() == 0


def test_components_of_long_chains(spark):
    links = spark.range(1, 60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    assert {r.root for r in components.components(links).collect()} == {1}


def test_large_buckets_are_cut_so_that_all_members_meet(spark):
    rows = spark.range(50).select((F.col("id") % 2 * F.col("id")).alias("key"), "id")
    dealt = components.split_buckets(rows, "key", "id", 10).where("key = 0").collect()
    met = {(a.id, b.id) for a in dealt for b in dealt if a.pair == b.pair and (a.side is None or a.side != b.side)}
    assert met == {(a, b) for a in range(0, 50, 2) for b in range(0, 50, 2)}


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 24))
    vectors = np.concatenate([centres, centres[rng.integers(0, 5, 150)] + rng.normal(size=(150, 24)) * 0.1])
    vectors = np.concatenate([vectors, vectors[:20], vectors[:5] * 3])
    label = rng.integers(0, 2, len(vectors))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    roots = smallest_reachable(len(vectors), np.argwhere(np.triu(near)).tolist())
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [0.0] * 24, 1), (903, [float("nan")] * 24, 1), (904, [None] * 24, 1),
           (905, vectors[0].tolist(), None), (906, [], 1), (907, [1.0], 1), (908, [2.0], 1)]
    rows = [(i, v, int(x)) for i, (v, x) in enumerate(zip(vectors.tolist(), label))] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = {i: (int(n), r) for i, (n, r) in enumerate(zip(near.sum(axis=1), roots))}
    expected |= {i: (0, i) for i, *_ in odd} | {907: (1, 907), 908: (1, 907)}
    for limit in (near_vectors.LARGE_BUCKET, 20):  # whole buckets, and buckets that are cut
        monkeypatch.setattr(near_vectors, "LARGE_BUCKET", limit)
        found = near_vectors.near_vectors(table).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
