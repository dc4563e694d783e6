from cadenza.llm import phrases
from tests.llm.rows import no_documents, odd_documents, sentence


def test_phrases_are_the_shortest_new_strings():
    text = "abababcab"
    ends = phrases.phrase_ends(text)
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == ["a", "b", "ab", "abc"]


def test_likeness_follows_the_shared_part():
    text, other = sentence(1, 800), "".join(map(chr, range(0x4E00, 0x5200)))
    near = [phrases.likeness(phrases.smallest_hashes(text), phrases.smallest_hashes(x))
            for x in (text, text[: len(text) * 2 // 3] + other, other)]
    assert near[0] == 1 and 0.2 < near[1] < 0.9 and near[2] == 0


def test_equal_texts_have_equal_fingerprints(spark):
    docs = odd_documents(spark).withColumnRenamed("source", "other")
    found = phrases.compare_texts(docs, ["doc_id"], "text", ["other"]).collect()
    assert len(found) == docs.count()
    assert {r.fingerprint for r in found if r.doc_id in (1, 2)} == {""}
    assert {r.near_other for r in found if r.doc_id == 2} == {1.0}
    assert len({r.fingerprint for r in found if r.doc_id == 6}) == 2
    assert phrases.compare_texts(no_documents(spark), ["doc_id"], "text", []).count() == 0
