"""Composer backfill: fill in missing composers from landed track-search results.

For every recording of a song without a composer, the track search text is built from the title and
the recording's performers; the first hit's first artist is that recording's candidate composer. A
song is resolved only when its candidates (misses aside) agree on exactly one name, compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.ids import assign_ids, max_id

SPOTIFY = 2


def _recordings_missing_composer(cat: Catalog) -> DataFrame:
    """(song_id, title, recording_id, performers) for each recording of a song with no composer;
    performers are the existing credited names in binary order, an empty list when there are none."""
    songs = cat.song.filter(F.col("composer_id").isNull()).select("song_id", "title")
    recordings = cat.recording.select("recording_id", "song_id").join(songs.select("song_id"), "song_id", "left_semi")
    names = (
        cat.recording_performer.select("recording_id", "performer_id")
        .join(recordings.select("recording_id"), "recording_id", "left_semi")
        .join(cat.performer.select("performer_id", "performer_name"), "performer_id")
    )
    per_recording = (
        recordings.join(names, "recording_id", "left")
        .groupBy("song_id", "recording_id")
        .agg(F.array_sort(F.collect_list("performer_name")).alias("performers"))
    )
    return songs.join(per_recording, "song_id", "left")


def songs_missing_composer(cat: Catalog) -> DataFrame:
    """One row per song without a composer, with its recordings (ascending) and their performer names."""
    entry = F.when(F.col("recording_id").isNotNull(), F.struct("recording_id", "performers"))
    return (
        _recordings_missing_composer(cat)
        .groupBy("song_id", "title")
        .agg(F.array_sort(F.collect_list(entry)).alias("recordings"))
        .select("song_id", "title", "recordings")
    )


def backfill_search_keys(cat: Catalog) -> DataFrame:
    """``track:<title>`` plus `` artist:<names joined by spaces>`` when the recording has performers."""
    flat = _recordings_missing_composer(cat).filter(F.col("recording_id").isNotNull())
    artist = F.when(F.size("performers") > 0, F.concat(F.lit(" artist:"), F.array_join("performers", " "))).otherwise("")
    key = F.concat(F.lit("track:"), F.coalesce(F.col("title"), F.lit("None")), artist)
    return flat.select("song_id", "recording_id", key.alias("search_key"))


def first_hits(search_results: DataFrame) -> DataFrame:
    """The best hit per query (lowest rank, then lowest track id); combined map-side per query."""
    best = F.min(F.struct("hit_rank", "track_id", "artists"))
    return search_results.groupBy("query").agg(best.alias("_h")).select(
        "query", F.col("_h.track_id").alias("track_id"), F.col("_h.artists").alias("artists"))


def backfill_candidates(keys: DataFrame, search_results: DataFrame) -> DataFrame:
    """First hit per recording whose search text equals a query exactly; its first artist, unsplit,
    is the candidate (null when the hit lists no artist)."""
    hits = first_hits(search_results)
    return keys.join(hits, keys.search_key == hits.query).select(
        "song_id", "recording_id", "track_id", F.get("artists", 0).alias("candidate"))


def _candidate_groups(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter(F.col("candidate").isNotNull())
        .groupBy("song_id")
        .agg(F.count_distinct("candidate").alias("_names"),
             F.min(F.struct("recording_id", "track_id", "candidate")).alias("_first"))
    )


def backfill_consensus(candidates: DataFrame) -> DataFrame:
    """Songs whose non-miss candidates hold exactly one name, with the lowest such recording's track."""
    return _candidate_groups(candidates).filter(F.col("_names") == 1).select(
        "song_id", F.col("_first.candidate").alias("composer_name"),
        F.col("_first.recording_id").alias("recording_id"), F.col("_first.track_id").alias("track_id"))


@dataclass(frozen=True)
class BackfillResult:
    catalog: Catalog
    applied: DataFrame  # song_id, composer_name, composer_id, recording_id, source_id, source_song_id


def backfill_apply(cat: Catalog, accepted: DataFrame) -> BackfillResult:
    """A new composer per accepted song (ids above every existing one, in song order), the song's
    composer set to it, and one Spotify link from the chosen recording to the chosen track."""
    base = max_id(cat.composer, "composer_id")
    applied = assign_ids(accepted, ["song_id"], base, "composer_id").select(
        "song_id", "composer_name", "composer_id", "recording_id",
        F.lit(SPOTIFY).cast("long").alias("source_id"), F.col("track_id").alias("source_song_id"))
    new_composer = F.col("_new")
    song = cat.song.join(applied.select("song_id", F.col("composer_id").alias("_new")), "song_id", "left").select(
        "song_id", F.coalesce(new_composer, F.col("composer_id")).alias("composer_id"), "title", "year")
    updated = cat.replace(
        composer=cat.composer.unionByName(applied.select("composer_id", "composer_name")),
        song=song,
        recording_source=cat.recording_source.unionByName(applied.select("recording_id", "source_id", "source_song_id")),
    )
    return BackfillResult(updated, applied)


def backfill_metrics(songs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Songs searched, resolved (one agreed name) and ambiguous (two or more names)."""
    groups = _candidate_groups(candidates)
    flags = songs.select(F.lit(1).alias("s"), F.lit(0).alias("r"), F.lit(0).alias("a")).unionByName(
        groups.select(F.lit(0).alias("s"), (F.col("_names") == 1).cast("int").alias("r"),
                      (F.col("_names") >= 2).cast("int").alias("a")))
    return flags.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("searched"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("resolved"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("ambiguous"))


def composer_backfill(cat: Catalog, search_results: DataFrame) -> tuple[BackfillResult, DataFrame]:
    """The whole backfill: returns the updated catalog and the searched/resolved/ambiguous counts."""
    songs = songs_missing_composer(cat)
    candidates = backfill_candidates(backfill_search_keys(cat), search_results)
    result = backfill_apply(cat, backfill_consensus(candidates))
    return result, backfill_metrics(songs, candidates)


# Reference SQL (DuckDB).
_RECORDINGS_SQL = """
WITH names AS (SELECT rp.recording_id, p.performer_name FROM recording_performer rp
               JOIN performer p ON p.performer_id = rp.performer_id),
recs AS (SELECT r.song_id, r.recording_id,
                coalesce(list_sort(list(n.performer_name) FILTER (WHERE n.performer_name IS NOT NULL)), []) AS performers
         FROM recording r LEFT JOIN names n ON n.recording_id = r.recording_id
         WHERE r.song_id IN (SELECT song_id FROM song WHERE composer_id IS NULL)
         GROUP BY r.song_id, r.recording_id)
"""

SONGS_MISSING_COMPOSER_SQL = _RECORDINGS_SQL + """
SELECT s.song_id, s.title,
       coalesce(list({'recording_id': recs.recording_id, 'performers': recs.performers} ORDER BY recs.recording_id)
                FILTER (WHERE recs.recording_id IS NOT NULL), []) AS recordings
FROM song s LEFT JOIN recs ON recs.song_id = s.song_id
WHERE s.composer_id IS NULL
GROUP BY s.song_id, s.title
"""

_KEYS_SQL = _RECORDINGS_SQL + """,
keys AS (SELECT recs.song_id, recs.recording_id,
                'track:' || coalesce(s.title, 'None') ||
                CASE WHEN len(recs.performers) > 0 THEN ' artist:' || array_to_string(recs.performers, ' ') ELSE '' END
                AS search_key
         FROM recs JOIN song s ON s.song_id = recs.song_id)
"""

BACKFILL_SEARCH_KEYS_SQL = _KEYS_SQL + "SELECT song_id, recording_id, search_key FROM keys"

_CANDIDATES_SQL = _KEYS_SQL + """,
hits AS (SELECT k.song_id, k.recording_id, r.track_id, r.artists,
                row_number() OVER (PARTITION BY k.recording_id ORDER BY r.hit_rank, r.track_id) AS rn
         FROM keys k JOIN search_results r ON r.query = k.search_key),
cand AS (SELECT song_id, recording_id, track_id, artists[1] AS candidate FROM hits WHERE rn = 1),
ok AS (SELECT * FROM cand WHERE candidate IS NOT NULL),
agree AS (SELECT song_id, count(DISTINCT candidate) AS names FROM ok GROUP BY song_id),
consensus AS (SELECT ok.song_id, ok.candidate AS composer_name, ok.recording_id, ok.track_id
              FROM ok JOIN agree ON agree.song_id = ok.song_id AND agree.names = 1
              QUALIFY row_number() OVER (PARTITION BY ok.song_id ORDER BY ok.recording_id) = 1)
"""

BACKFILL_CANDIDATES_SQL = _CANDIDATES_SQL + "SELECT song_id, recording_id, track_id, candidate FROM cand"
BACKFILL_CONSENSUS_SQL = _CANDIDATES_SQL + "SELECT * FROM consensus"
BACKFILL_APPLY_SQL = _CANDIDATES_SQL + """
SELECT song_id, composer_name,
       (SELECT max(composer_id) FROM composer) + row_number() OVER (ORDER BY song_id) AS composer_id,
       recording_id, CAST(2 AS BIGINT) AS source_id, track_id AS source_song_id
FROM consensus
"""
BACKFILL_METRICS_SQL = _CANDIDATES_SQL + """
SELECT (SELECT count(*) FROM song WHERE composer_id IS NULL) AS searched,
       (SELECT count(*) FROM agree WHERE names = 1) AS resolved,
       (SELECT count(*) FROM agree WHERE names >= 2) AS ambiguous
"""
