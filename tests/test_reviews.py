"""Names for review, maps of merged ids, standings, monthly charts and failing links: hand-made cases, brute force
over many names, and reference SQL. Names and payloads are made up for the tests."""

import datetime as dt
import random
import unicodedata

import pytest

from cadenza.operators import review, snapshots, standings
from cadenza.plans import resolve_jobs
from cadenza.sources import catalog_store
from tests.catalog_builder import make_catalog
from tests.helpers import assert_same_rows
from tests.payload_builder import T0, landed

D = dt.datetime(2022, 1, 5, 6)


def form(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower()
    return " ".join(sorted("".join(c if c.isalnum() else " " for c in bare).split()))


def edits(word):
    letters = "abcdefghijklmnoprstuvyz "
    for i in range(len(word) + 1):
        yield word[:i] + word[i + 1 :]
        for c in letters:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1 :]


def test_names_one_edit_apart_equal_brute_force(spark):
    rng = random.Random(4)
    names = ["Holt, Ana", "Ána  Holt", "Anna Holt", "Ana B. Holt", "?!", "...", "X", "Y", "Жан", "Жаж"]
    while len(names) < 2000:
        name = "".join(rng.choices("abno", k=rng.randint(3, 6))) + rng.choice([" ", ", ", "-"]) + rng.choice(["Holt", "Hold", "Vry"])
        names.append(name if rng.random() < 0.5 else name.title())
    cat = make_catalog(spark, performer=list(enumerate(names)), composer=[(1, "Ana Holt"), (2, "Anna Holt")])
    got = {(r.kind, r.id, r.other_id): r.distance for r in review.name_merge_review(cat).collect()}
    kept = {}
    for i, name in enumerate(names):  # equal names merge; these differ in case only
        kept.setdefault(name.lower(), (i, form(name)))
    by_form = {}
    for i, f in kept.values():
        if f:
            by_form.setdefault(f, []).append(i)
    want = {("composer", 1, 2): 1}
    for f, ids in by_form.items():
        for i in ids:
            want |= {("performer", i, j): 0 for j in ids if i < j}
        for g in {e for e in edits(f) if e != f and e in by_form and e == e.strip()} | ({"жаж"} if f == "жан" else set()):
            want |= {("performer", min(i, j), max(i, j)): 1 for i in ids for j in by_form[g]}
    assert got == want


def test_merge_map_follows_merged_performers_and_songs(spark, scratch):
    cat = make_catalog(
        spark, performer=[(1, "Ana"), (2, "ANA")], song=[(5, None, "Air", None), (6, None, "air", None)],
        recording=[(8, 5, None), (9, 6, None)], recording_performer=[(8, 1), (9, 2)], recording_source=[(8, 1, "a"), (9, 1, "b")],
        popularity_measure=[(1, 1, D, 5, 9)])
    root = f"{scratch}/catalog"
    resolve_jobs.publish_merge(spark, cat, root)
    found = {tuple(r) for r in catalog_store.read_side_table(spark, root, resolve_jobs.MERGE_MAP).collect()}
    assert found == {("performer", 2, 1), ("song", 6, 5), ("recording", 9, 8)}
    merged = catalog_store.read_catalog(spark, root)
    assert [tuple(r) for r in merged.recording_performer.collect()] == [(8, 1)]
    assert merged.popularity_measure.first().recording_id == 8 and merged.recording.first().song_id == 5
    # A later ingest brings an older spelling of the same performer, which the next merge prefers.
    grown = merged.replace(performer=merged.performer.unionByName(spark.createDataFrame([(0, "aná")], merged.performer.schema)))
    resolve_jobs.publish_merge(spark, grown, root)
    since_start = {tuple(r) for r in resolve_jobs.ids_merged_since(spark, root, 0).collect()}
    assert since_start == {("performer", 2, 0), ("performer", 1, 0), ("song", 6, 5), ("recording", 9, 8)}
    assert {tuple(r) for r in resolve_jobs.ids_merged_since(spark, root, 1).collect()} == {("performer", 1, 0)}
    assert resolve_jobs.ids_merged_since(spark, root, 2).count() == 0


def test_equal_values_share_a_standing(spark):
    values = {1: (10, 20, 20, 50), 2: (7, None, 7, 9)}
    fact = [(10 * t + i, t, D, v, i) for t, row in values.items() for i, v in enumerate(row)]
    fact += [(90, 3, D, 5, 1), (91, 4, D, 5, 1), (92, 3, D, 5, 9), (93, 4, D, 6, 9), (94, 1, None, 99, 0)]
    cat = make_catalog(spark, popularity_measure=fact, recording=[(0, 3, None), (1, 4, None)], song=[(3, None, "Air", None)])
    got = {r.recording_id: tuple(r)[1:] for r in standings.cross_service_standing(cat).collect()}
    assert got == {
        0: ("Air", 0, 0, None, None, None, 0), 1: (None, 0.25, None, 0, 0, None, 0.25),
        2: (None, 0.25, 0, None, None, None, 0.25), 3: (None, 0.75, pytest.approx(2 / 3), None, None, None, pytest.approx(0.75 - 2 / 3)),
    }


def test_a_month_without_a_place_gives_no_previous_position(spark):
    months = [dt.datetime(2021, 12, 31, 23), dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 9)]
    songs = [(s, 1 + s // 2, f"s{s}", None) for s in range(4)]
    fact = [(i, 1, m, value * (1 if m.month == 12 else 3 - value // 10), s) for i, (m, s, value) in enumerate(
        (m, s, 10 + 10 * (s // 2)) for m in months for s in range(4) if m.month != 1 or s < 2)]
    cat = make_catalog(spark, popularity_measure=fact, song=songs, recording=[(s, s, None) for s in range(4)],
                       composer=[(1, "A"), (2, "B")])
    got = {(r.month.month, r.composer_id): (r.position, r.avg_popularity, r.previous_position) for r in standings.monthly_composer_chart(cat).collect()}
    assert got == {(12, 2): (1, 20, None), (12, 1): (2, 10, None), (1, 1): (1, 20, 2), (3, 1): (1, 20, None), (3, 2): (2, 20, None)}


def test_failures_since_the_last_success(spark):
    day = 24 * 60
    good, bad = {"id": 7, "rank": 5}, {"error": {"code": 4}}
    # Landed out of order: failed on Monday, succeeded on Tuesday, failed on Thursday and Friday.
    rows = landed(spark, [(1, "track", "7", 4 * day, "{"), (1, "track", "7", day, good), (1, "track", "7", 3 * day, bad),
                          (1, "track", "7", 0, bad), (1, "track", "7", 3 * day, bad), (1, "track", "8", 0, {"id": 8}),
                          (1, "track", "9", 0, bad), (1, "track", "9", 1, good)])
    links = spark.createDataFrame([(1, 1, "7"), (1, 1, "7"), (2, 1, "8"), (3, 1, "9"), (4, 1, "10")], "recording_id long, source_id long, source_song_id string")
    services = spark.createDataFrame([(1, "Deezer")], "source_id long, name string")
    got = {r.recording_id: r for r in snapshots.failing_links(snapshots.snapshot_worklist(links, services), rows).collect()}
    assert set(got) == {1, 2}

    def at(minutes):
        return (T0 + dt.timedelta(minutes=minutes)).replace(tzinfo=None)

    assert tuple(got[1])[3:] == (at(day), at(3 * day), at(4 * day), 2, ["error", "unparsable"])
    assert tuple(got[2])[3:] == (None, at(0), at(0), 1, ["missing_value"])


def test_recordings_whose_titles_and_performers_contain_each_other(spark):
    titles = ["Air in D", "Air in D (live)", "AIR IN D", "in D: Air, Air", "Gavotte", "?!", None]
    trio = [(r, p) for r in (1, 2) for p in (1, 2, 3)]
    cat = make_catalog(
        spark, song=[(i, None, t, None) for i, t in enumerate(titles)], recording=[(i + 1, i, None) for i in range(len(titles))],
        performer=[(1, "Ana"), (2, "Ben"), (3, "Cy"), (4, "ANA")],
        recording_performer=[*trio, (3, 4), (4, 3), (4, 99), (5, 1), (6, 1), (7, 1)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in review.recording_match_review(cat).collect()}
    assert got == {
        (1, 2): ("Air in D", "Air in D (live)", 3, 0.75), (3, 2): ("AIR IN D", "Air in D (live)", 1, 0.75),
        (1, 4): ("Air in D", "in D: Air, Air", 1, 1.0), (4, 2): ("in D: Air, Air", "Air in D (live)", 1, 0.75)}


def test_only_telling_words_are_looked_up(spark):
    """Words that are the rarest of no title find nothing, so titles aren't indexed under them."""
    titles = spark.createDataFrame([(["air", "in", "d"],), (["air", "in", "d", "live"],), (["gavotte", "in"],)], "words array<string>")
    got = {" ".join(r.words): (r.word, set(r.telling_words)) for r in review.with_rarest(titles, "words", "word").collect()}
    assert got == {"air in d": ("air", {"air"}), "air in d live": ("live", {"air", "live"}), "gavotte in": ("gavotte", {"gavotte"})}
