"""Reports that follow the snapshots: append what has landed, then rank the updated fact.

Top and bottom recordings read the latest day alone, and leaderboards the totals that each append keeps up to date, so a
daily run doesn't read the history again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import rankings
from cadenza.plans import snapshot_jobs
from cadenza.plans.reports import MINIMUM_RECORDINGS, MINIMUM_SONGS, TOP_N
from cadenza.session import job_output_dir
from cadenza.sources import snapshot_store
from cadenza.sources.catalog_store import path_exists

REPORT_SCHEMA = ("report string, measure_type string, position int, entity_id long, label string, value double, "
                 "service_name string, pop_measure_type_id long")
REPORT_COLUMNS = ["report", "pop_measure_type_id", "measure_type", "service_name", "position", "entity_id", "label", "value"]


def rank_store(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Top and bottom recordings and the composer and performer leaderboards of the stored fact, in one shape.

    Equal values are ordered by recording and time, not by measurement id, which depends on the order of the appends.
    """
    cat = snapshot_jobs.catalog_with_snapshots(spark, root, store)
    day = rankings.latest_day(cat.popularity_measure)
    labels = rankings.measure_labels(cat)
    totals = snapshot_store.read_totals(spark, store).select(
        "recording_id", "pop_measure_type_id", F.col("total").alias("_sum"), F.col("valued").alias("_cnt"))

    def shape(name: str, df: DataFrame, position: str, entity: str, label: str, value: str) -> DataFrame:
        columns = {"report": F.lit(name), "position": F.col(position), "entity_id": F.col(entity), "label": F.col(label),
                   "value": F.col(value).cast("double")}
        return df.select("pop_measure_type_id", "measure_type", "service_name", *[c.alias(n) for n, c in columns.items()])

    parts = [shape(name, rankings.placed_measurements(cat, TOP_N, descending, day, ("recording_id", "date")),
                   "service_rank_noties", "recording_id", "title", "value")
             for name, descending in (("top_recordings", True), ("bottom_recordings", False))]
    for name, board in (("composer", rankings.composer_leaderboard(cat, totals, MINIMUM_SONGS, TOP_N)),
                        ("performer", rankings.performer_leaderboard(cat, totals, MINIMUM_RECORDINGS, TOP_N))):
        parts.append(shape(f"top_{name}s", board.join(labels, "pop_measure_type_id", "left"), "source_rank", f"{name}_id",
                           f"{name}_name", "avg_popularity"))
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def read_reports(spark: SparkSession, store: str, service: str | None = None, measure: int | None = None) -> DataFrame:
    """The reports of the store's latest state; of one service or measure, only its folder is opened."""
    found = spark.read.schema(REPORT_SCHEMA).parquet(_report_folder(spark, store))
    if service is not None:
        found = found.where(F.col("service_name") == service)
    if measure is not None:
        found = found.where(F.col("pop_measure_type_id") == measure)
    return found.select(*REPORT_COLUMNS)


def _report_folder(spark: SparkSession, store: str) -> str:
    return f"{store}/reports/{snapshot_store.read_state(spark, store).version:010d}"


def snapshot_report_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the landed snapshots to the catalog's fact, kept in ``store``, and publish the reports by service and
    measure. Failed lookups go to the store's rejects. A rerun on the same payloads appends nothing."""
    store = store or job_output_dir(spark, "report-store")
    snapshot_jobs.keep_fact(spark, root, store)
    snapshot_jobs.popularity_snapshot_batch(spark, root, store)
    folder = _report_folder(spark, store)
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        rank_store(spark, root, store).coalesce(1).write.mode("overwrite").partitionBy("service_name", "pop_measure_type_id").parquet(folder)
    return read_reports(spark, store)
