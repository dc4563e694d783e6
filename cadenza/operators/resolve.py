"""Entity resolution: find and merge duplicate composers, performers, songs, recordings and links.

Each merge builds an ``(old_id, keep_id)`` mapping and applies it: children are repointed with a left
join and ``coalesce``, and the absorbed parents are removed with a ``left_anti`` join. Survivors keep
their own spelling. Names and titles compare under ``cadenza.functions.names`` (case and accents
ignored, spaces significant).

Mappings are built with aggregations rather than windows partitioned by name, so a name shared by a
large share of the rows is combined map-side instead of being sorted inside one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.functions.names import name_key
from cadenza.session import cut_lineage


# ---------------------------------------------------------------------------------------- groups
def _name_groups(df: DataFrame, id_col: str, name_col: str, kind: str, keep_null_group: bool) -> DataFrame:
    rows = df if keep_null_group else df.filter(F.col(name_col).isNotNull())
    return (
        rows.groupBy(name_key(name_col).alias("_k"))
        .agg(F.min_by(name_col, id_col).alias("group_key"), F.count(F.lit(1)).alias("members"))
        .filter(F.col("members") > 1)
        .select(F.lit(kind).alias("kind"), F.col("group_key").cast("string").alias("group_key"), "members")
    )


def recording_groups(recording: DataFrame) -> DataFrame:
    return (
        recording.groupBy("song_id").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
        .select(F.lit("recording").alias("kind"), F.col("song_id").cast("string").alias("group_key"), "members")
    )


def link_groups(recording_source: DataFrame) -> DataFrame:
    return (
        recording_source.groupBy("recording_id", "source_id", "source_song_id")
        .agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
        .select(F.lit("recording_source").alias("kind"),
                F.concat_ws("|", F.col("recording_id").cast("string"), F.col("source_id").cast("string"),
                            "source_song_id").alias("group_key"), "members")
    )


def duplicate_groups_of(cat: Catalog, kind: str) -> DataFrame:
    if kind == "composer":
        return _name_groups(cat.composer, "composer_id", "composer_name", "composer", False)
    if kind == "performer":
        return _name_groups(cat.performer, "performer_id", "performer_name", "performer", False)
    if kind == "song":
        return _name_groups(cat.song, "song_id", "title", "song", True)
    if kind == "recording":
        return recording_groups(cat.recording)
    if kind == "recording_source":
        return link_groups(cat.recording_source)
    raise ValueError(kind)


STAGES = ("composer", "performer", "song", "recording", "recording_source")


def duplicate_groups(cat: Catalog) -> DataFrame:
    """Every group of two or more equal rows, by kind, with the lowest id's spelling as its key."""
    return reduce(DataFrame.unionByName, [duplicate_groups_of(cat, k) for k in STAGES])


# ------------------------------------------------------------------------------ name-based merges
def name_merge_mapping(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id, keep_id) for every row whose name equals that of a lower id; keep_id is the lowest such id."""
    keeps = (
        df.groupBy(name_key(name_col).alias("_k"))
        .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    return (
        df.select(id_col, name_key(name_col).alias("_k"))
        .join(keeps, "_k")
        .filter(F.col(id_col) != F.col("keep_id"))
        .select(id_col, "keep_id")
    )


def _repoint(child: DataFrame, fk: str, mapping: DataFrame, mapping_id: str) -> DataFrame:
    # Adaptive execution broadcasts the mapping when its materialised size is below the broadcast
    # threshold and keeps a (skew-split) shuffle join otherwise.
    m = mapping.select(F.col(mapping_id).alias(fk), F.col("keep_id").alias("_keep"))
    cols = [F.coalesce("_keep", fk).alias(fk) if c == fk else F.col(c) for c in child.columns]
    return child.join(m, fk, "left").select(*cols)


def dedupe_composers_mapping(cat: Catalog) -> DataFrame:
    return name_merge_mapping(cat.composer, "composer_id", "composer_name")


def apply_composer_merge(cat: Catalog, mapping: DataFrame) -> Catalog:
    return cat.replace(
        song=_repoint(cat.song, "composer_id", mapping, "composer_id"),
        composer=cat.composer.join(mapping.select("composer_id"), "composer_id", "left_anti"),
    )


def dedupe_performers_mapping(cat: Catalog) -> DataFrame:
    return name_merge_mapping(cat.performer, "performer_id", "performer_name")


def apply_performer_merge(cat: Catalog, mapping: DataFrame) -> Catalog:
    """Repoint the bridge; a recording crediting two equal performers keeps one row."""
    bridge = _repoint(cat.recording_performer, "performer_id", mapping, "performer_id").distinct()
    return cat.replace(
        recording_performer=bridge,
        performer=cat.performer.join(mapping.select("performer_id"), "performer_id", "left_anti"),
    )


def dedupe_songs_mapping(cat: Catalog) -> DataFrame:
    """Per group of equal non-null titles, the survivor is the lowest id having a composer, else the
    lowest id; composers may differ. Null titles are never merged."""
    songs = cat.song.filter(F.col("title").isNotNull())
    keeps = (
        songs.groupBy(name_key("title").alias("_k"))
        .agg(
            F.coalesce(F.min(F.when(F.col("composer_id").isNotNull(), F.col("song_id"))), F.min("song_id")).alias("keep_id"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
    return (
        songs.select("song_id", name_key("title").alias("_k"))
        .join(keeps, "_k")
        .filter(F.col("song_id") != F.col("keep_id"))
        .select("song_id", "keep_id")
    )


def apply_song_merge(cat: Catalog, mapping: DataFrame) -> Catalog:
    return cat.replace(
        recording=_repoint(cat.recording, "song_id", mapping, "song_id"),
        song=cat.song.join(mapping.select("song_id"), "song_id", "left_anti"),
    )


# ------------------------------------------------------------------------------ recording merges
def recording_performer_sets(cat: Catalog) -> DataFrame:
    """Sorted distinct performer ids per recording having a performer and a source link."""
    linked = cat.recording_performer.join(cat.recording_source.select("recording_id"), "recording_id", "left_semi")
    return (
        linked.groupBy("recording_id")
        .agg(F.array_sort(F.collect_set("performer_id")).alias("performer_ids"))
        .join(cat.recording.select("recording_id", "song_id"), "recording_id")
        .select("recording_id", "song_id", "performer_ids")
    )


def dedupe_recordings_mapping(cat: Catalog) -> DataFrame:
    """Within a song, each recording maps to the first recording, by set size descending then id, whose
    performer set contains its own (itself included). Returns recording_id, keep_id, song_id for the
    recordings whose target is another recording.

    Identical sets collapse first; the first containing recording of a set is then either the first
    strict superset (larger sets come first) or the lowest id with the same set. Supersets are found
    without pairing every two sets of a song: each set is joined only to the sets holding its rarest
    performer, since every superset must hold that performer.
    """
    sets = cut_lineage(recording_performer_sets(cat))
    distinct_sets = sets.groupBy("song_id", "performer_ids").agg(F.min("recording_id").alias("rep_id")).withColumn(
        "set_size", F.size("performer_ids"))
    distinct_sets = cut_lineage(distinct_sets)  # three branches below read it
    index = distinct_sets.select("song_id", "performer_ids", "rep_id", "set_size",
                                 F.explode("performer_ids").alias("performer_id"))
    frequency = index.groupBy("song_id", "performer_id").agg(F.count(F.lit(1)).alias("_freq"))
    pivots = (
        index.join(frequency, ["song_id", "performer_id"])
        .groupBy("song_id", "performer_ids")
        .agg(F.min(F.struct("_freq", "performer_id")).alias("_p"))
        .select("song_id", "performer_ids", F.col("_p.performer_id").alias("pivot"))
    )
    holders = index.select(
        "song_id", F.col("performer_id").alias("pivot"), F.col("performer_ids").alias("_sup_ids"),
        F.col("rep_id").alias("_sup_rep"), F.col("set_size").alias("_sup_size"))
    targets = (
        pivots.join(holders, ["song_id", "pivot"])
        .filter(F.size(F.array_except("performer_ids", "_sup_ids")) == 0)
        .groupBy("song_id", "performer_ids")
        .agg(F.min(F.struct((-F.col("_sup_size")).alias("_neg"), F.col("_sup_rep").alias("_rep"))).alias("_t"))
        .select("song_id", "performer_ids", F.col("_t._rep").alias("keep_id"))
    )
    return (
        sets.join(targets, ["song_id", "performer_ids"])
        .filter(F.col("recording_id") != F.col("keep_id"))
        .select("recording_id", "keep_id", "song_id")
    )


def apply_recording_merge(cat: Catalog, mapping: DataFrame) -> Catalog:
    """Survivors take the union of performers and every link and measurement of what they absorb."""
    m = mapping.select("recording_id", "keep_id")
    return cat.replace(
        recording_performer=_repoint(cat.recording_performer, "recording_id", m, "recording_id").distinct(),
        recording_source=_repoint(cat.recording_source, "recording_id", m, "recording_id"),
        popularity_measure=_repoint(cat.popularity_measure, "recording_id", m, "recording_id"),
        recording=cat.recording.join(m.select("recording_id"), "recording_id", "left_anti"),
    )


def repoint_measurements(fact: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Measurements after recording merges in turn. The mappings are joined into one, so that the fact is joined once."""
    maps = [m.select(F.lit("recording").alias("kind"), F.col("recording_id").alias("old_id"), "keep_id") for m in mappings]
    return _repoint(fact, "recording_id", reduce(compose_merge_maps, maps), "old_id")


def merged_measurement_counts(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Measurements per surviving recording. They are counted first, so the mapping meets a row for each recording."""
    counts = fact.groupBy("recording_id").agg(F.count(F.lit(1)).alias("measurements"))
    return _repoint(counts, "recording_id", mapping, "recording_id").groupBy("recording_id").agg(F.sum("measurements").alias("measurements"))


def merged_recording_summary(cat: Catalog, measurements: DataFrame | None = None) -> DataFrame:
    """Per recording: sorted distinct performer ids, link count and measurement count (``measurements``, if known)."""
    performers = cat.recording_performer.groupBy("recording_id").agg(
        F.array_sort(F.collect_set("performer_id")).alias("performers"))
    links = cat.recording_source.groupBy("recording_id").agg(F.count(F.lit(1)).alias("links"))
    if measurements is None:
        measurements = cat.popularity_measure.groupBy("recording_id").agg(F.count(F.lit(1)).alias("measurements"))
    return (
        cat.recording.select("recording_id")
        .join(performers, "recording_id", "left")
        .join(links, "recording_id", "left")
        .join(measurements, "recording_id", "left")
        .select("recording_id",
                F.coalesce("performers", F.array().cast("array<bigint>")).alias("performers"),
                F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("measurements", F.lit(0)).alias("measurements"))
    )


def dedupe_recording_sources(recording_source: DataFrame) -> DataFrame:
    """One copy of each identical (recording, source, external id) link; ids compare exactly."""
    return recording_source.distinct()


# ---------------------------------------------------------------------------------------- chain
@dataclass(frozen=True)
class DedupeResult:
    catalog: Catalog
    stage_groups: DataFrame  # stage, groups
    mappings: dict


def dedupe_catalog(cat: Catalog, checkpoint: bool = True) -> DedupeResult:
    """Composer, performer, song, recording and link merges in that order, each on the catalog the last
    one left, with the duplicate-group count of each stage taken as the stage starts.

    With ``checkpoint`` each stage's mapping and the tables it changes are written to the shared
    checkpoint folder before the next stage, which keeps lineage short and lets a lost executor's work
    be recovered from disk rather than recomputed from the first stage. The fact is the exception: only
    the recording stage repoints it and no later stage reads it, so its lineage stays one scan and one
    join with the checkpointed mapping, and it is written once, by whoever publishes the result.
    """
    stages = (
        ("composer", dedupe_composers_mapping, apply_composer_merge, ["song", "composer"]),
        ("performer", dedupe_performers_mapping, apply_performer_merge, ["recording_performer", "performer"]),
        ("song", dedupe_songs_mapping, apply_song_merge, ["recording", "song"]),
        ("recording", dedupe_recordings_mapping, apply_recording_merge,
         ["recording_performer", "recording_source", "recording"]),
    )
    keep = cut_lineage if checkpoint else (lambda df: df)
    counts, mappings = [], {}
    for stage, build, apply, changed in stages:
        counts.append(_stage_count(cat, stage))
        mappings[stage] = keep(build(cat))
        merged = apply(cat, mappings[stage])
        cat = merged.replace(**{n: keep(getattr(merged, n)) for n in changed})
    counts.append(_stage_count(cat, "recording_source"))
    cat = cat.replace(recording_source=keep(dedupe_recording_sources(cat.recording_source)))
    return DedupeResult(cat, reduce(DataFrame.unionByName, counts), mappings)


MERGED_KINDS = {"composer": "composer_id", "performer": "performer_id", "song": "song_id", "recording": "recording_id"}


def merge_map(mappings: dict[str, DataFrame]) -> DataFrame:
    """``kind``, ``old_id`` and ``keep_id`` of every row that a merge removed, from its stages' mappings.

    Within a stage a row is merged straight into one that stays, so no ``keep_id`` is itself an ``old_id`` of its kind.
    """
    return reduce(DataFrame.unionByName, [
        mappings[kind].select(F.lit(kind).alias("kind"), F.col(id_col).alias("old_id"), "keep_id") for kind, id_col in MERGED_KINDS.items()])


def compose_merge_maps(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One map for two merges in turn: what the first one kept may have been merged again by the second."""
    again = later.select("kind", F.col("old_id").alias("keep_id"), F.col("keep_id").alias("_now"))
    moved = earlier.join(again, ["kind", "keep_id"], "left").select("kind", "old_id", F.coalesce("_now", "keep_id").alias("keep_id"))
    return moved.unionByName(later)


def _stage_count(cat: Catalog, stage: str) -> DataFrame:
    return duplicate_groups_of(cat, stage).groupBy().count().select(
        F.lit(stage).alias("stage"), F.col("count").alias("groups"))


# Reference SQL (DuckDB). Name equality is approximated by folding the stroke letters (which have no
# Unicode decomposition), then lower-casing and stripping accents after Unicode composition; this agrees
# with the collation on Latin names.
_NAME_KEY = "lower(strip_accents(nfc_normalize(translate({c}, 'ØøŁłĐđ', 'OoLlDd'))))"

DUPLICATE_GROUPS_SQL = f"""
SELECT 'composer' AS kind, arg_min(composer_name, composer_id) AS group_key, count(*) AS members
FROM composer GROUP BY {_NAME_KEY.format(c='composer_name')} HAVING count(*) > 1
UNION ALL
SELECT 'performer', arg_min(performer_name, performer_id), count(*)
FROM performer GROUP BY {_NAME_KEY.format(c='performer_name')} HAVING count(*) > 1
UNION ALL
SELECT 'song', arg_min(title, song_id), count(*)
FROM song GROUP BY {_NAME_KEY.format(c='title')} HAVING count(*) > 1
UNION ALL
SELECT 'recording', CAST(song_id AS VARCHAR), count(*) FROM recording GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'recording_source', recording_id || '|' || source_id || '|' || source_song_id, count(*)
FROM recording_source GROUP BY recording_id, source_id, source_song_id HAVING count(*) > 1
"""

DEDUPE_COMPOSERS_SQL = f"""
SELECT composer_id, keep_id FROM (
  SELECT composer_id, min(composer_id) OVER (PARTITION BY {_NAME_KEY.format(c='composer_name')}) AS keep_id FROM composer)
WHERE composer_id <> keep_id
"""

DEDUPE_PERFORMERS_SQL = f"""
WITH m AS (SELECT performer_id, min(performer_id) OVER (PARTITION BY {_NAME_KEY.format(c='performer_name')}) AS keep_id
           FROM performer)
SELECT DISTINCT rp.recording_id, coalesce(m.keep_id, rp.performer_id) AS performer_id
FROM recording_performer rp LEFT JOIN m ON m.performer_id = rp.performer_id
"""

DEDUPE_SONGS_SQL = f"""
WITH g AS (SELECT song_id, {_NAME_KEY.format(c='title')} AS k, composer_id FROM song WHERE title IS NOT NULL),
keep AS (SELECT k, coalesce(min(CASE WHEN composer_id IS NOT NULL THEN song_id END), min(song_id)) AS keep_id
         FROM g GROUP BY k HAVING count(*) > 1)
SELECT g.song_id, keep.keep_id FROM g JOIN keep USING (k) WHERE g.song_id <> keep.keep_id
"""

def _performer_sets_sql(recording: str = "recording", bridge: str = "recording_performer",
                        links: str = "recording_source") -> str:
    return f"""
SELECT rp.recording_id, r.song_id, list_sort(list(DISTINCT rp.performer_id)) AS performer_ids
FROM {bridge} rp JOIN {recording} r ON r.recording_id = rp.recording_id
WHERE rp.recording_id IN (SELECT recording_id FROM {links})
GROUP BY rp.recording_id, r.song_id
"""


def _dedupe_recordings_sql(recording: str = "recording", bridge: str = "recording_performer",
                           links: str = "recording_source") -> str:
    """The direct statement: pair every two recordings of a song and keep the first containing one."""
    return f"""
WITH s AS ({_performer_sets_sql(recording, bridge, links)}),
pairs AS (
  SELECT a.recording_id, b.recording_id AS keep_id, a.song_id,
         row_number() OVER (PARTITION BY a.recording_id ORDER BY len(b.performer_ids) DESC, b.recording_id) AS rn
  FROM s a JOIN s b ON a.song_id = b.song_id AND list_has_all(b.performer_ids, a.performer_ids))
SELECT recording_id, keep_id, song_id FROM pairs WHERE rn = 1 AND keep_id <> recording_id
"""


RECORDING_PERFORMER_SETS_SQL = _performer_sets_sql()
DEDUPE_RECORDINGS_SQL = _dedupe_recordings_sql()

DEDUPE_RECORDING_SOURCES_SQL = "SELECT DISTINCT recording_id, source_id, source_song_id FROM recording_source"

MERGE_RECORDING_CHILDREN_SQL = f"""
WITH m AS ({DEDUPE_RECORDINGS_SQL}),
remaining AS (SELECT recording_id FROM recording WHERE recording_id NOT IN (SELECT recording_id FROM m)),
target AS (SELECT recording_id AS src, recording_id AS dst FROM remaining
           UNION ALL SELECT recording_id, keep_id FROM m),
perf AS (SELECT t.dst AS recording_id, list_sort(list(DISTINCT rp.performer_id)) AS performers
         FROM recording_performer rp JOIN target t ON t.src = rp.recording_id GROUP BY t.dst),
links AS (SELECT coalesce(m.keep_id, rs.recording_id) AS recording_id, count(*) AS links
          FROM recording_source rs LEFT JOIN m ON m.recording_id = rs.recording_id GROUP BY 1),
meas AS (SELECT coalesce(m.keep_id, pm.recording_id) AS recording_id, count(*) AS measurements
         FROM popularity_measure pm LEFT JOIN m ON m.recording_id = pm.recording_id GROUP BY 1)
SELECT x.recording_id, coalesce(perf.performers, []) AS performers, coalesce(links.links, 0) AS links,
       coalesce(meas.measurements, 0) AS measurements
FROM remaining x
LEFT JOIN perf ON perf.recording_id = x.recording_id
LEFT JOIN links ON links.recording_id = x.recording_id
LEFT JOIN meas ON meas.recording_id = x.recording_id
"""

# The chained merge, stage by stage on the tables the earlier stages left.
DEDUPE_CATALOG_SQL = f"""
WITH pm AS (SELECT performer_id, min(performer_id) OVER (PARTITION BY {_NAME_KEY.format(c='performer_name')}) AS keep_id
            FROM performer),
bridge2 AS (SELECT DISTINCT rp.recording_id, coalesce(pm.keep_id, rp.performer_id) AS performer_id
            FROM recording_performer rp LEFT JOIN pm ON pm.performer_id = rp.performer_id),
sm AS ({DEDUPE_SONGS_SQL}),
recording2 AS (SELECT r.recording_id, coalesce(sm.keep_id, r.song_id) AS song_id, r.recorded_date
               FROM recording r LEFT JOIN sm ON sm.song_id = r.song_id),
rm AS ({_dedupe_recordings_sql('recording2', 'bridge2', 'recording_source')}),
links3 AS (SELECT coalesce(rm.keep_id, l.recording_id) AS recording_id, l.source_id, l.source_song_id
           FROM recording_source l LEFT JOIN rm ON rm.recording_id = l.recording_id),
g AS ({DUPLICATE_GROUPS_SQL})
SELECT 'composer' AS stage, (SELECT count(*) FROM g WHERE kind = 'composer') AS groups
UNION ALL SELECT 'performer', (SELECT count(*) FROM g WHERE kind = 'performer')
UNION ALL SELECT 'song', (SELECT count(*) FROM g WHERE kind = 'song')
UNION ALL SELECT 'recording', (SELECT count(*) FROM (SELECT song_id FROM recording2 GROUP BY song_id HAVING count(*) > 1))
UNION ALL SELECT 'recording_source', (SELECT count(*) FROM (SELECT recording_id, source_id, source_song_id FROM links3
                                                            GROUP BY ALL HAVING count(*) > 1))
"""

# What became of the removed ids in the chained merge.
CATALOG_MERGE_MAP_SQL = f"""
WITH pm AS (SELECT performer_id, min(performer_id) OVER (PARTITION BY {_NAME_KEY.format(c='performer_name')}) AS keep_id
            FROM performer),
bridge2 AS (SELECT DISTINCT rp.recording_id, coalesce(pm.keep_id, rp.performer_id) AS performer_id
            FROM recording_performer rp LEFT JOIN pm ON pm.performer_id = rp.performer_id),
sm AS ({DEDUPE_SONGS_SQL}),
recording2 AS (SELECT r.recording_id, coalesce(sm.keep_id, r.song_id) AS song_id, r.recorded_date
               FROM recording r LEFT JOIN sm ON sm.song_id = r.song_id)
SELECT 'composer' AS kind, composer_id AS old_id, keep_id FROM ({DEDUPE_COMPOSERS_SQL})
UNION ALL SELECT 'performer', performer_id, keep_id FROM pm WHERE keep_id <> performer_id
UNION ALL SELECT 'song', song_id, keep_id FROM sm
UNION ALL SELECT 'recording', recording_id, keep_id FROM ({_dedupe_recordings_sql('recording2', 'bridge2', 'recording_source')})
"""
