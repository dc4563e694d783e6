"""Split staged tracks into catalog rows under fresh ids.

Per staged track: a new song and recording, a source link, a new composer when the track names one,
and a performer per credited name with its bridge row. Deezer performers reuse the lowest id of an
existing performer with an equal name (new equal names share one new id); other services create a
performer per credited name. Every new id is above every existing id of its table and is given in a
stable order of the staged rows, so the same input always yields the same ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.ids import assign_ids, max_id
from cadenza.functions.names import name_key
from cadenza.operators.ingest import STAGED_COLUMNS
from cadenza.session import cut_lineage
from cadenza.sources.payloads import DEEZER


def performer_get_or_create(performer: DataFrame, names: DataFrame) -> DataFrame:
    """Per distinct name: the lowest existing id of an equal name (is_new false), else a new id above
    every existing one, shared by equal new names (is_new true)."""
    existing = performer.groupBy(name_key("performer_name").alias("_k")).agg(F.min("performer_id").alias("_old"))
    distinct_names = names.select("performer_name").filter(F.col("performer_name").isNotNull()).distinct()
    matched = distinct_names.withColumn("_k", name_key("performer_name")).join(existing, "_k", "left")
    new_groups = matched.filter(F.col("_old").isNull()).groupBy("_k").agg(F.min("performer_name").alias("_spelling"))
    new_ids = assign_ids(new_groups, ["_spelling"], max_id(performer, "performer_id"), "_new").select("_k", "_new")
    return matched.join(new_ids, "_k", "left").select(
        "performer_name", F.coalesce("_old", "_new").alias("performer_id"), F.col("_old").isNull().alias("is_new"))


def recording_get_or_create(recording: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct (song_id, recorded_date) request: the lowest recording with that song and date, or a
    new id above every existing one. A null date never matches."""
    distinct_requests = requests.select("song_id", "recorded_date").distinct()
    existing = recording.filter(F.col("recorded_date").isNotNull()).groupBy("song_id", "recorded_date").agg(
        F.min("recording_id").alias("_old"))
    matched = distinct_requests.join(existing, ["song_id", "recorded_date"], "left")
    fresh = assign_ids(matched.filter(F.col("_old").isNull()).select("song_id", "recorded_date"),
                       ["song_id", "recorded_date"], max_id(recording, "recording_id"), "_new")
    fresh = fresh.select(F.col("song_id").alias("_s"), F.col("recorded_date").alias("_d"), "_new")
    same = (F.col("song_id") == F.col("_s")) & F.col("recorded_date").eqNullSafe(F.col("_d"))
    return matched.join(fresh, same, "left").select(
        "song_id", "recorded_date", F.coalesce("_old", "_new").alias("recording_id"),
        F.col("_old").isNull().alias("is_new"))


@dataclass(frozen=True)
class ShredResult:
    catalog: Catalog
    rows: DataFrame  # staged columns plus song_id, recording_id, composer_id, performer_ids


def catalog_shred(cat: Catalog, staged: DataFrame) -> ShredResult:
    """Catalog rows for each staged track; returns the grown catalog and the per-track ids.

    The staged rows and their numbering are checkpointed once: the id assignments below each sample and
    scan their input, and would otherwise recompute the payload parsing every time.
    """
    order = [F.col(c) for c in STAGED_COLUMNS]
    numbered = cut_lineage(assign_ids(cut_lineage(staged.select(*STAGED_COLUMNS)), order, 0, "_row"))
    song_base = max_id(cat.song, "song_id")
    recording_base = max_id(cat.recording, "recording_id")
    composer_base = max_id(cat.composer, "composer_id")
    performer_base = max_id(cat.performer, "performer_id")

    rows = numbered.withColumn("song_id", F.col("_row") + song_base).withColumn(
        "recording_id", F.col("_row") + recording_base)
    composers = assign_ids(rows.filter(F.col("composer_name").isNotNull()).select("_row", "composer_name"),
                           ["_row"], composer_base, "composer_id")
    rows = rows.join(composers.select("_row", "composer_id"), "_row", "left")

    credits = rows.select("_row", "source_id", F.posexplode("performers").alias("_pos", "performer_name")).filter(
        F.col("performer_name").isNotNull())
    deezer = credits.filter(F.col("source_id") == DEEZER)
    reused = cut_lineage(performer_get_or_create(cat.performer, deezer))
    n_new_deezer = reused.filter("is_new").select("performer_id").distinct().count()
    deezer_ids = deezer.join(reused.select("performer_name", "performer_id"), "performer_name")
    others = assign_ids(credits.filter(F.col("source_id") != DEEZER), ["_row", "_pos"],
                        performer_base + n_new_deezer, "performer_id")
    credited = deezer_ids.unionByName(others)
    ids_per_row = credited.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "performer_id"))).alias("_ids"))
    out = rows.join(ids_per_row, "_row", "left").withColumn(
        "performer_ids", F.coalesce(F.transform("_ids", lambda x: x["performer_id"]), F.array().cast("array<bigint>")))

    new_performers = (
        reused.filter("is_new").groupBy("performer_id").agg(F.min("performer_name").alias("performer_name"))
        .unionByName(others.select("performer_id", "performer_name"))
    )
    bridge = credited.join(rows.select("_row", "recording_id"), "_row").select("recording_id", "performer_id").distinct()
    updated = cat.replace(
        song=cat.song.unionByName(out.select("song_id", "composer_id", "title", F.lit(None).cast("int").alias("year"))),
        recording=cat.recording.unionByName(out.select("recording_id", "song_id", "recorded_date")),
        recording_source=cat.recording_source.unionByName(out.select("recording_id", "source_id", "source_song_id")),
        composer=cat.composer.unionByName(composers.select("composer_id", "composer_name")),
        performer=cat.performer.unionByName(new_performers.select("performer_id", "performer_name")),
        recording_performer=cat.recording_performer.unionByName(bridge),
    )
    result = out.select(*STAGED_COLUMNS[:-1], "song_id", "recording_id", "composer_id", "performer_ids").drop(
        "date_precision")
    return ShredResult(updated, result)
