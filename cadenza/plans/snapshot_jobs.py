"""Popularity snapshot jobs: batch and incremental appends of landed lookups to the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import Catalog, fact_columns, load_catalog, load_input, table_path
from cadenza.functions.ids import max_id
from cadenza.operators import snapshots
from cadenza.session import cut_lineage, job_output_dir
from cadenza.sources import snapshot_store
from cadenza.sources.catalog_store import is_folder
from cadenza.streaming import payload_stream

APPENDED_COLUMNS = ["pop_measure_type_id", "date", "value", "recording_id"]


def _inputs(spark: SparkSession, root: str):
    cat = load_catalog(spark, root)
    return cat, load_input(spark, root, "landed_payload"), snapshots.snapshot_worklist(cat.recording_source, cat.source_service)


def snapshot_worklist(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root)[2]


def snapshot_extract(spark: SparkSession, root: str) -> DataFrame:
    _, landed, worklist = _inputs(spark, root)
    return snapshots.snapshot_extract(worklist, landed)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, landed, worklist = _inputs(spark, root)
    return snapshots.snapshot_rejects(worklist, landed)


def failing_links(spark: SparkSession, root: str) -> DataFrame:
    """Service links whose lookups have failed ever since their last usable reading."""
    _, landed, worklist = _inputs(spark, root)
    return snapshots.failing_links(worklist, landed)


def snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    """The whole fact after appending the landed lookups once."""
    cat, landed, worklist = _inputs(spark, root)
    return snapshots.snapshot_append(cat.popularity_measure, worklist, landed).fact


def popularity_snapshot_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the measurements of all landed lookups not yet applied to ``store`` (one run); failed
    lookups go to the store's rejects. Returns the rows this run appended."""
    store = store or job_output_dir(spark, "snapshot-store")
    cat, landed, worklist = _inputs(spark, root)
    run = _next_run(spark, store)
    lookups = cut_lineage(snapshots.parsed_lookups(landed))  # parsed once for measurements, rejects and ledger
    payload_stream.append_run(spark, store, run, lookups, worklist, max_id(cat.popularity_measure, "popularity_measure_id"))
    return spark.read.schema(snapshot_store.FACT_SCHEMA).parquet(f"{store}/facts/run={run}").select(*APPENDED_COLUMNS)


def keep_fact(spark: SparkSession, root: str, store: str) -> snapshot_store.State:
    """Make the catalog's own fact the first run of ``store``, unless it is there already."""
    return snapshot_store.import_fact(spark, store, load_catalog(spark, root).popularity_measure)


def catalog_with_snapshots(spark: SparkSession, root: str, store: str) -> Catalog:
    """The catalog whose fact also holds what batch and streaming runs appended to ``store``, for reports, merges
    and the next published version."""
    cat, state = load_catalog(spark, root), snapshot_store.read_state(spark, store)
    stored = snapshot_store.read_fact(spark, store, state)
    if state.imported_id is None:
        stored = fact_columns(cat.popularity_measure).unionByName(fact_columns(stored))
    return cat.replace(popularity_measure=stored)


def _next_run(spark: SparkSession, store: str) -> str:
    """The name of the next batch run; one that ended before its commit is repeated."""
    return f"batch-{sum(run.startswith('batch-') for run in snapshot_store.read_state(spark, store).runs)}"


def snapshot_store_compaction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep the fact in ``store``, append the landed lookups of each service in a run of its own, merge the small files
    that this leaves, and report the days."""
    store = store or job_output_dir(spark, "compacted-store")
    _, landed, worklist = _inputs(spark, root)
    top_id = keep_fact(spark, root, store).top_id
    parsed = snapshots.parsed_lookups(landed)
    parts = job_output_dir(spark, "parsed-lookups")  # by service, as each run reads those of one several times
    parsed.write.partitionBy("source_id").parquet(parts)
    lookups = spark.read.schema(parsed.schema).parquet(parts).select(parsed.columns)
    for source_id in snapshots.LOOKUP_KIND:
        payload_stream.append_run(spark, store, _next_run(spark, store), lookups.filter(F.col("source_id") == source_id), worklist, top_id)
    snapshot_store.compact(spark, store)
    return snapshot_store.day_report(spark, store)


def popularity_totals_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read landed_payload as a stream into ``store`` and return the totals of each recording and measure, which every
    append brings up to date from its new rows alone."""
    store = store or job_output_dir(spark, "totals-store")
    keep_fact(spark, root, store)
    popularity_snapshot_incremental(spark, root, store)
    mean = F.try_divide(F.col("total").cast("double"), F.col("valued").cast("double"))
    return snapshot_store.read_totals(spark, store).select(
        "recording_id", "pop_measure_type_id", "readings", "valued", mean.alias("avg_value"),
        "first_date", "first_value", "last_date", "last_value")


def _landed_source(spark: SparkSession, root: str) -> dict[str, str | None]:
    """Where a stream finds the landed payloads: the table's own folder, or its single file in ``root``."""
    path = table_path(root, "landed_payload")
    return {"source_dir": path, "glob": None} if is_folder(spark, path) else {"source_dir": root, "glob": path.rsplit("/", 1)[1]}


def popularity_snapshot_incremental(spark: SparkSession, root: str, store: str | None = None,
                                    checkpoint: str | None = None) -> DataFrame:
    """Read landed_payload as a stream and append measurements as they land; returns the appended rows."""
    store = store or job_output_dir(spark, "snapshot-stream-store")
    checkpoint = checkpoint or f"{store}/_checkpoint"
    cat = load_catalog(spark, root)
    worklist = snapshots.snapshot_worklist(cat.recording_source, cat.source_service)
    appended = payload_stream.run_incremental_snapshot(
        spark, worklist=worklist, fact_max_id=max_id(cat.popularity_measure, "popularity_measure_id"), store=store,
        checkpoint=checkpoint, **_landed_source(spark, root))
    return appended.select(*APPENDED_COLUMNS)


def payload_redelivery_dedupe(spark: SparkSession, root: str, out_dir: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Read landed_payload as a stream and pass each distinct delivery on once."""
    out_dir = out_dir or job_output_dir(spark, "landed-deduped")
    checkpoint = checkpoint or f"{out_dir}_checkpoint"
    return payload_stream.run_redelivery_dedupe(spark, out_dir=out_dir, checkpoint=checkpoint, **_landed_source(spark, root))
