"""Incremental jobs that read landed payloads as a stream.

Both jobs checkpoint their progress (source offsets and dedupe state) so a stopped job restarts where it
left off. Redelivered identical payloads are dropped with streaming deduplication keyed on every
column (the body by its SHA-256), without a watermark: a copy arriving weeks late is still recognised,
and a late but new payload is still delivered. The dedupe state lives in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import snapshots
from cadenza.schema import LANDED_PAYLOAD
from cadenza.sources import snapshot_store

KEY_COLUMNS = ["source_id", "kind", "request_key", "fetched_at", "_body_sha"]


def landed_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_PAYLOAD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def drop_redeliveries(stream: DataFrame) -> DataFrame:
    """Each distinct landed row once, in any arrival order."""
    return stream.withColumn("_body_sha", F.sha2("body", 256)).dropDuplicates(KEY_COLUMNS).drop("_body_sha")


def run_redelivery_dedupe(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available input into a Parquet sink (exactly once via the sink's commit log) and
    return the sink's contents."""
    query = (
        drop_redeliveries(landed_stream(spark, source_dir, glob, max_files_per_trigger))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(LANDED_PAYLOAD).parquet(out_dir)


def append_run(spark: SparkSession, store: str, run: str, lookups: DataFrame, worklist: DataFrame, fact_max_id: int) -> None:
    """Append one run's measurements to the snapshot store; a run that is already committed changes nothing.

    Batch and streaming runs share the store. Ids continue after the largest id of the original fact and of every other
    run. The ledger holds which payload was applied to which recording, so a link added later still gets its
    measurements; only entries of the days being appended are read. ``lookups`` are parsed lookup payloads
    (``snapshots.parsed_lookups``), read several times.
    """
    state = snapshot_store.read_state(spark, store)
    if run in state.runs:
        return
    day = F.to_date("fetched_at").alias("fetched_day")
    ledger = snapshot_store.read_ledger(spark, store, state).join(
        F.broadcast(lookups.select(day).distinct()), "fetched_day", "left_semi").select("payload_key", "recording_id")
    nothing = spark.createDataFrame([], snapshot_store.FACT_SCHEMA)
    result = snapshots.snapshot_append(nothing, worklist, None, ledger, base_id=max(fact_max_id, state.top_id), lookups=lookups)
    snapshots.rejects_from_lookups(worklist, lookups, include_unfetched=False).write.mode(
        "overwrite").parquet(f"{store}/rejects/run={run}")
    applied = result.ledger.join(ledger, ["payload_key", "recording_id"], "left_anti")
    applied.join(lookups.select(F.col("_payload").alias("payload_key"), day), "payload_key").write.mode(
        "overwrite").parquet(f"{store}/ledger/run={run}")
    snapshot_store.write_run(spark, store, run, result.appended)


def run_incremental_snapshot(spark: SparkSession, source_dir: str, worklist: DataFrame, fact_max_id: int,
                             store: str, checkpoint: str, glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append measurements as payloads land; returns every row appended so far.

    Bodies are parsed as they stream in, and the stateful dedupe keys on the payload hash, so neither
    the shuffle into the state store nor the state holds JSON bodies. Each micro-batch is a run named by
    its batch id, so a batch replayed after a failure replaces its own partial output, or adds nothing if it
    was committed (exactly-once together with the checkpoint).
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_run(spark, store, f"stream-{batch_id}", batch, worklist, fact_max_id)
        finally:
            batch.unpersist()

    query = (
        snapshots.parsed_lookups(landed_stream(spark, source_dir, glob, max_files_per_trigger))
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshot_store.read_appended(spark, store)


# Reference SQL (DuckDB): each distinct landed row once.
PAYLOAD_REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT source_id, kind, request_key, fetched_at, body FROM landed_payload"
