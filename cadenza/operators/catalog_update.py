"""Add new tracks to a merged catalog without merging it again.

In a merged catalog every composer, performer and title stands once, so the tables themselves tell which id survives for
a name. A new track's names are looked up there; only unknown ones become rows. The result equals that of adding all rows
and merging everything: new ids are higher, so the oldest row of a name stays, but for a title whose known song has no
composer, which gives way to a new one that has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.ids import assign_ids, max_id
from cadenza.functions.names import name_key
from cadenza.operators import resolve
from cadenza.operators.ingest import DEEZER_TRACKS_SQL, LASTFM_TRACKS_SQL, SPOTIFY_TRACKS_SQL, STAGED_COLUMNS, TIDAL_TRACKS_SQL
from cadenza.session import cut_lineage

NAMED = {"composer": ("composer_id", "composer_name"), "performer": ("performer_id", "performer_name"), "song": ("song_id", "title")}


def merge_names(cat: Catalog) -> Catalog:
    """Merge composers, performers and songs of equal names, once, before tracks are added."""
    for mapping, apply, changed in (
        (resolve.dedupe_composers_mapping, resolve.apply_composer_merge, ["song", "composer"]),
        (resolve.dedupe_performers_mapping, resolve.apply_performer_merge, ["recording_performer", "performer"]),
        (resolve.dedupe_songs_mapping, resolve.apply_song_merge, ["recording", "song"]),
    ):
        merged = apply(cat, cut_lineage(mapping(cat)))
        cat = merged.replace(**{name: cut_lineage(getattr(merged, name)) for name in changed})
    return cat


def last_ids(cat: Catalog, before: dict[str, int] | None = None) -> dict[str, int]:
    """The highest id given out so far per kind. Merges remove rows, so what was ``before`` counts as well: an id that once
    stood for something must not return as something else."""
    return {kind: max(max_id(getattr(cat, kind), f"{kind}_id"), (before or {}).get(kind, 0)) for kind in (*NAMED, "recording")}


def _names_with_ids(table: DataFrame, kind: str, names: DataFrame, last_id: int) -> DataFrame:
    """``names`` (_row, _pos, name) with the ``id`` of each: the known one, or a new one that equal names share.

    New ids follow the order of the tracks; ``_new`` marks the row whose spelling a new id takes.
    """
    id_col, name_col = NAMED[kind]
    known = table.select(name_key(name_col).alias("_k"), F.col(id_col).alias("_known"))
    found = cut_lineage(names.withColumn("_k", name_key("name")).join(known, "_k", "left"))
    firsts = found.where(F.col("_known").isNull()).groupBy("_k").agg(F.min(F.struct("_row", "_pos")).alias("_first"))
    numbered = assign_ids(firsts.select("_first"), ["_first"], last_id, "_id")
    fresh = firsts.join(numbered, "_first").select("_k", "_first", "_id")
    return found.join(fresh, "_k", "left").select(
        "_row", "_pos", "name", F.coalesce("_known", "_id").alias("id"),
        F.coalesce(F.struct("_row", "_pos") == F.col("_first"), F.lit(False)).alias("_new"))


def _songs_of_tracks(song: DataFrame, tracks: DataFrame, last_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For ``tracks`` (_row, title, composer_id): the song of each, new songs, and known songs that new ones replace."""
    known = song.where(F.col("title").isNotNull()).select(
        name_key("title").alias("_k"), F.col("song_id").alias("_known"), F.col("composer_id").isNotNull().alias("_composed"))
    # A null title is never equal to another, so its track has a song of its own.
    named = tracks.withColumns({"_k": name_key("title"), "_own": F.when(F.col("title").isNull(), F.col("_row"))})
    best = F.min(F.struct(F.col("composer_id").isNull().alias("_bare"), "_row", "title", "composer_id")).alias("_best")
    groups = named.groupBy("_k", "_own").agg(best).join(known, "_k", "left")
    stays = F.col("_known").isNotNull() & (F.col("_composed") | F.col("_best._bare"))
    groups = cut_lineage(groups.withColumn("_stays", stays).select("_k", "_own", "_known", "_stays", "_best.*"))
    fresh = cut_lineage(assign_ids(groups.where(~F.col("_stays")).select("_row", "title", "composer_id"), ["_row"], last_id, "song_id"))
    placed = groups.join(fresh.select("_row", "song_id"), "_row", "left").select(
        "_k", "_own", "_known", "_stays", F.when(F.col("_stays"), F.col("_known")).otherwise(F.col("song_id")).alias("song_id"))
    placed = cut_lineage(placed)
    titled = named.where("_own IS NULL").join(placed.where("_own IS NULL").select("_k", "song_id"), "_k").select("_row", "song_id")
    untitled = placed.where("_own IS NOT NULL").select(F.col("_own").alias("_row"), "song_id")
    replaced = placed.where(F.col("_known").isNotNull() & ~F.col("_stays")).select(F.col("_known").alias("song_id"), F.col("song_id").alias("keep_id"))
    return titled.unionByName(untitled), fresh.select("song_id", "composer_id", "title", F.lit(None).cast("int").alias("year")), replaced


def add_tracks(cat: Catalog, staged: DataFrame, ids: dict[str, int] | None = None) -> Catalog:
    """``cat``, whose names are merged, with the ``staged`` tracks: a recording, a link and credits for each.

    New ids follow those of ``ids`` (see ``last_ids``), by default the highest in ``cat``.
    """
    ids = ids or last_ids(cat)
    rows = cut_lineage(assign_ids(cut_lineage(staged.select(*STAGED_COLUMNS)), STAGED_COLUMNS, 0, "_row"))
    composers = cut_lineage(_names_with_ids(cat.composer, "composer", rows.where(F.col("composer_name").isNotNull()).select(
        "_row", F.lit(0).alias("_pos"), F.col("composer_name").alias("name")), ids["composer"]))
    credits = rows.select("_row", F.posexplode("performers").alias("_pos", "name")).where(F.col("name").isNotNull())
    performers = cut_lineage(_names_with_ids(cat.performer, "performer", credits, ids["performer"]))
    tracks = rows.join(composers.select("_row", F.col("id").alias("composer_id")), "_row", "left")
    song_of, new_songs, replaced = _songs_of_tracks(cat.song, tracks.select("_row", "title", "composer_id"), ids["song"])
    recorded = F.col("_row") + ids["recording"]
    recordings = rows.join(song_of, "_row").withColumn("recording_id", recorded)
    moved = resolve.apply_song_merge(cat, replaced)

    def new(found: DataFrame, kind: str) -> DataFrame:
        id_col, name_col = NAMED[kind]
        return found.where("_new").select(F.col("id").alias(id_col), F.col("name").alias(name_col))

    return cat.replace(
        composer=cat.composer.unionByName(new(composers, "composer")),
        performer=cat.performer.unionByName(new(performers, "performer")),
        song=moved.song.unionByName(new_songs),
        recording=moved.recording.unionByName(recordings.select("recording_id", "song_id", "recorded_date")),
        recording_source=cat.recording_source.unionByName(recordings.select("recording_id", "source_id", "source_song_id")),
        recording_performer=cat.recording_performer.unionByName(
            performers.select(recorded.alias("recording_id"), F.col("id").alias("performer_id")).distinct()),
    )


def name_report(given: Catalog, updated: Catalog, staged: DataFrame) -> DataFrame:
    """Per kind and name among the ``staged`` tracks: the first service that brings it, whether ``given`` knows it, and the
    given id that stands for it in ``updated``, null if a new row does."""
    names = {"composer": F.col("composer_name"), "performer": F.explode("performers"), "song": F.col("title")}
    parts = []
    for kind, (id_col, name_col) in NAMED.items():
        brought = staged.select(names[kind].alias("name"), "source_id").where(F.col("name").isNotNull()).groupBy("name").agg(
            F.min("source_id").alias("source_id")).withColumn("_k", name_key("name"))
        first = brought.groupBy("_k").agg(F.min("source_id").alias("first_source_id"))
        known = getattr(given, kind).groupBy(name_key(name_col).alias("_k")).agg(F.lit(True).alias("_given"))
        now = getattr(updated, kind).select(name_key(name_col).alias("_k"), F.col(id_col).alias("_id"))
        kept = F.when(F.col("_id") <= max_id(getattr(given, kind), id_col), F.col("_id"))
        parts.append(brought.join(first, "_k").join(known, "_k", "left").join(now, "_k", "left").select(
            F.lit(kind).alias("kind"), "name", "first_source_id", F.coalesce("_given", F.lit(False)).alias("is_known"), kept.alias("keep_id")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): names of all staged tracks against the given tables.
_STAGED_SQL = " UNION ALL BY NAME ".join(
    f"SELECT * FROM ({sql})" for sql in (SPOTIFY_TRACKS_SQL, DEEZER_TRACKS_SQL, LASTFM_TRACKS_SQL, TIDAL_TRACKS_SQL))
_KEY = "lower(strip_accents(nfc_normalize(translate({}, 'ØøŁłĐđ', 'OoLlDd'))))"
CATALOG_UPDATE_SQL = f"""
WITH staged AS ({_STAGED_SQL}),
n AS (SELECT 'composer' AS kind, composer_name AS name, source_id, false AS composed FROM staged
      UNION ALL SELECT 'performer', unnest(performers), source_id, false FROM staged
      UNION ALL SELECT 'song', title, source_id, composer_name IS NOT NULL FROM staged),
k AS (SELECT kind, name, {_KEY.format('name')} AS k, source_id, composed FROM n WHERE name IS NOT NULL),
f AS (SELECT kind, k, min(source_id) AS first_source_id, bool_or(composed) AS composed FROM k GROUP BY ALL),
g AS (SELECT 'composer' AS kind, {_KEY.format('composer_name')} AS k, min(composer_id) AS id, true AS composed FROM composer GROUP BY ALL
      UNION ALL SELECT 'performer', {_KEY.format('performer_name')}, min(performer_id), true FROM performer GROUP BY ALL
      UNION ALL SELECT 'song', {_KEY.format('title')}, coalesce(min(song_id) FILTER (composer_id IS NOT NULL), min(song_id)),
                       count(composer_id) > 0 FROM song WHERE title IS NOT NULL GROUP BY 1, 2)
SELECT DISTINCT k.kind, k.name, f.first_source_id, g.id IS NOT NULL AS is_known,
       CASE WHEN g.composed OR NOT f.composed THEN g.id END AS keep_id
FROM k JOIN f USING (kind, k) LEFT JOIN g USING (kind, k)
"""
