"""Reference checks: catalog rows that point to an id that does not exist."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.catalog import Catalog
from cadenza.session import job_output_dir
from cadenza.sources.catalog_store import path_exists


@dataclass(frozen=True)
class OrphanCheck:
    report: DataFrame  # check_name, bad_rows, bad_ids
    quarantine: DataFrame  # check_name, bad_id, row (JSON of the failing row)


def _checks(cat: Catalog) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    return [
        ("song.composer_id", cat.song.filter(F.col("composer_id").isNotNull()), "composer_id", cat.composer, "composer_id"),
        ("recording.song_id", cat.recording, "song_id", cat.song, "song_id"),
        ("recording_performer.recording_id", cat.recording_performer, "recording_id", cat.recording, "recording_id"),
        ("recording_performer.performer_id", cat.recording_performer, "performer_id", cat.performer, "performer_id"),
        ("recording_source.recording_id", cat.recording_source, "recording_id", cat.recording, "recording_id"),
        ("recording_source.source_id", cat.recording_source, "source_id", cat.source_service, "source_id"),
        ("popularity_measure.recording_id", cat.popularity_measure, "recording_id", cat.recording, "recording_id"),
        ("popularity_measure.pop_measure_type_id", cat.popularity_measure, "pop_measure_type_id",
         cat.pop_measure_type, "pop_measure_type_id"),
    ]


def catalog_orphans(cat: Catalog) -> OrphanCheck:
    """Per check, rows whose reference is absent and the distinct missing ids.

    Rows are counted per referenced id together with the parent's ids (combined map-side), so an id referenced by a large
    share of the rows never reaches one task whole. The missing ids are stored, so that Spark knows their size before they
    meet the rows again: a few are broadcast, and the rows need neither a shuffle nor a sort. A check without missing ids
    doesn't read its rows again.
    Failing rows go to ``quarantine`` for a side table; the report has one row per check, zeros included.
    """
    spark = cat.song.sparkSession
    checks = _checks(cat)
    counts = []
    for name, child, fk, parent, pk in checks:
        ids = child.select(F.col(fk).alias("bad_id"), F.lit(1).alias("_row")).unionByName(
            parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("bad_id"), F.lit(0).alias("_row")))
        missing = ids.groupBy("bad_id").agg(F.sum("_row").alias("_rows"), F.min("_row").alias("_least")).where("_least = 1")
        counts.append(missing.select(F.lit(name).alias("check_name"), "_rows", "bad_id"))
    stored = job_output_dir(spark, "missing-ids")
    reduce(DataFrame.unionByName, counts).write.partitionBy("check_name").parquet(stored)
    schema = "_rows long, bad_id long"
    missing = {name: spark.read.schema(schema).parquet(f"{stored}/check_name={name}") for name, *_ in checks
               if path_exists(spark, f"{stored}/check_name={name}")}
    bad, totals = [spark.createDataFrame([], "check_name string, bad_id long, row string")], []
    for name, child, fk, *_ in checks:
        if name in missing:
            rows = child.join(missing[name].select(F.col("bad_id").alias(fk)), fk, "left_semi")
            bad.append(rows.select(F.lit(name).alias("check_name"), F.col(fk).alias("bad_id"),
                                   F.to_json(F.struct(*child.columns)).alias("row")))
        ids = missing.get(name, spark.createDataFrame([], schema))
        totals.append(ids.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("bad_rows"), F.count(F.lit(1)).alias("bad_ids"))
                      .select(F.lit(name).alias("check_name"), "bad_rows", "bad_ids"))
    return OrphanCheck(reduce(DataFrame.unionByName, totals), reduce(DataFrame.unionByName, bad))


CATALOG_ORPHANS_SQL = """
SELECT 'song.composer_id' AS check_name, count(*) AS bad_rows, count(DISTINCT composer_id) AS bad_ids
FROM song WHERE composer_id IS NOT NULL AND composer_id NOT IN (SELECT composer_id FROM composer)
UNION ALL SELECT 'recording.song_id', count(*), count(DISTINCT song_id) FROM recording
WHERE song_id NOT IN (SELECT song_id FROM song)
UNION ALL SELECT 'recording_performer.recording_id', count(*), count(DISTINCT recording_id) FROM recording_performer
WHERE recording_id NOT IN (SELECT recording_id FROM recording)
UNION ALL SELECT 'recording_performer.performer_id', count(*), count(DISTINCT performer_id) FROM recording_performer
WHERE performer_id NOT IN (SELECT performer_id FROM performer)
UNION ALL SELECT 'recording_source.recording_id', count(*), count(DISTINCT recording_id) FROM recording_source
WHERE recording_id NOT IN (SELECT recording_id FROM recording)
UNION ALL SELECT 'recording_source.source_id', count(*), count(DISTINCT source_id) FROM recording_source
WHERE source_id NOT IN (SELECT source_id FROM source_service)
UNION ALL SELECT 'popularity_measure.recording_id', count(*), count(DISTINCT recording_id) FROM popularity_measure
WHERE recording_id NOT IN (SELECT recording_id FROM recording)
UNION ALL SELECT 'popularity_measure.pop_measure_type_id', count(*), count(DISTINCT pop_measure_type_id)
FROM popularity_measure WHERE pop_measure_type_id NOT IN (SELECT pop_measure_type_id FROM pop_measure_type)
"""
