"""The stored popularity fact: measurements by calendar day, appended run by run and merged into few files.

``facts/run=<run>/pop_date=<day>`` holds what one run wrote for a day, ``totals`` what its readings add to the totals of
each recording and measure, ``ledger`` which payloads it applied and ``rejects`` which lookups failed. Nothing of it
counts until a file in ``commits`` names it. Readers take the latest commit, so they see a whole change or none of it; a
job that was stopped leaves files that no commit names, and its run is repeated under the same name. Superseded files stay
in place for readers that are still at work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.catalog import fact_columns
from cadenza.sources.catalog_store import list_names

FACT_SCHEMA = "popularity_measure_id bigint, pop_measure_type_id bigint, date timestamp_ntz, value bigint, recording_id bigint"
TOTALS_SCHEMA = ("recording_id bigint, pop_measure_type_id bigint, readings bigint, valued bigint, total decimal(38,0), "
                 "first_date timestamp_ntz, first_value bigint, last_date timestamp_ntz, last_value bigint")
LEDGER_SCHEMA = "payload_key string, recording_id bigint, fetched_day date"
FILE_BYTES = 128 * 1024 * 1024
IMPORT = "fact"  # the run that holds a catalog's own fact
DAYS_AT_ONCE, ROWS_AT_ONCE = 32, 4_000_000  # that a task writes, roughly
TOTALS_PARTS = 8  # partial totals that are kept side by side


class State(NamedTuple):
    """What a commit says: the runs applied, the largest measurement id, that of the imported fact, the folders of each
    day below ``facts`` and the partial totals."""

    version: int = 0
    runs: tuple[str, ...] = ()
    top_id: int = 0
    imported_id: int | None = None
    days: dict[str, list[str]] = {}
    totals: tuple[str, ...] = ()


def read_state(spark: SparkSession, store: str) -> State:
    versions = [int(n) for n in list_names(spark, f"{store}/commits") if n.isdigit()]
    if not versions:
        return State()
    text = spark.sparkContext.wholeTextFiles(f"{store}/commits/{max(versions):010d}", 1).first()[1]
    return State(**json.loads(text))


def commit(spark: SparkSession, store: str, change: Callable[[State], State]) -> State:
    """Apply ``change`` to the latest state and publish it. If another job publishes first, its state is changed instead."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    draft = hadoop.Path(f"{store}/commits/draft-{uuid.uuid4().hex}")
    files = draft.getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    no_overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    while True:
        before = read_state(spark, store)
        state = change(before)._replace(version=before.version + 1)
        out = files.create(draft, True)
        out.write(bytearray(json.dumps(state._asdict()).encode()))
        out.close()
        target = hadoop.Path(f"{store}/commits/{state.version:010d}")
        try:
            context.rename(files.makeQualified(draft), files.makeQualified(target), no_overwrite)
            return state
        except Exception:
            if not files.exists(target):
                raise


# ---------------------------------------------------------------------------------------- reading
def read_fact(spark: SparkSession, store: str, state: State | None = None) -> DataFrame:
    """All measurements of the store, with ``pop_date``, by which a filter opens only the folders of its days."""
    state = state or read_state(spark, store)
    paths = [f"{store}/facts/{folder}" for folders in state.days.values() for folder in folders]
    if not paths:
        return spark.createDataFrame([], f"{FACT_SCHEMA}, pop_date date")
    rows = spark.read.schema(f"{FACT_SCHEMA}, run string, pop_date date").option("basePath", f"{store}/facts").parquet(*paths)
    return rows.drop("run")


def read_appended(spark: SparkSession, store: str) -> DataFrame:
    """The measurements that runs have appended, without an imported fact."""
    state = read_state(spark, store)
    rows = fact_columns(read_fact(spark, store, state))
    return rows if state.imported_id is None else rows.where(F.col("popularity_measure_id") > state.imported_id)


def read_ledger(spark: SparkSession, store: str, state: State) -> DataFrame:
    """Which payloads the committed runs have applied to which recordings."""
    runs = [f"{store}/ledger/run={run}" for run in state.runs if run != IMPORT]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LEDGER_SCHEMA)


# ----------------------------------------------------------------------------------------- totals
def merge_totals(parts: DataFrame) -> DataFrame:
    """Add up partial totals. The first reading is the earliest one, of equal times that of the greatest value; the last
    reading is the latest, chosen alike. A null value comes after all others."""
    # Flipped bits turn the order of values round without leaving their range.
    first = F.min(F.when(F.col("first_date").isNotNull(), F.struct(
        "first_date", F.col("first_value").isNull().alias("_null"), F.bitwise_not("first_value").alias("_value"))))
    last = F.max(F.when(F.col("last_date").isNotNull(), F.struct("last_date", "last_value")))
    return parts.groupBy("recording_id", "pop_measure_type_id").agg(
        F.sum("readings").alias("readings"), F.sum("valued").alias("valued"), F.sum("total").alias("total"), first.alias("_f"),
        last.alias("_l")).select(
        "recording_id", "pop_measure_type_id", "readings", "valued", F.col("total").cast("decimal(38,0)").alias("total"),
        F.col("_f.first_date").alias("first_date"), F.bitwise_not("_f._value").alias("first_value"), "_l.last_date", "_l.last_value")


def totals_of(fact: DataFrame) -> DataFrame:
    """Totals of the readings in ``fact``."""
    ends = [F.col(source).alias(name) for name, source in
            (("first_date", "date"), ("first_value", "value"), ("last_date", "date"), ("last_value", "value"))]
    return merge_totals(fact.select("recording_id", "pop_measure_type_id", F.lit(1).alias("readings"),
                                    F.col("value").isNotNull().cast("int").alias("valued"),
                                    F.col("value").cast("decimal(38,0)").alias("total"), *ends))


def read_totals(spark: SparkSession, store: str, state: State | None = None) -> DataFrame:
    """Per recording and measure: all ``readings``, those ``valued``, their ``total``, and the first and last reading."""
    state = state or read_state(spark, store)
    paths = [f"{store}/totals/{part}" for part in state.totals]
    if not paths:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    parts = spark.read.schema(TOTALS_SCHEMA).parquet(*paths)
    return merge_totals(parts) if len(paths) > 1 else parts


# ---------------------------------------------------------------------------------------- writing
def write_run(spark: SparkSession, store: str, run: str, rows: DataFrame, imported: bool = False) -> State:
    """Write a run's measurements and totals and commit them together; ``rows`` are read several times."""
    day = F.to_date("date")
    top, size, days = rows.agg(F.max("popularity_measure_id"), F.count(F.lit(1)), F.count_distinct(day)).first()
    # Sorted into ranges of days, a task writes a few days, and a day comes from one task or two unless it is large.
    tasks = min(1 + max(days // DAYS_AT_ONCE, size // ROWS_AT_ONCE), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = rows.withColumn("pop_date", day).repartitionByRange(tasks, "pop_date", "popularity_measure_id")
    ranged.write.mode("overwrite").partitionBy("pop_date").parquet(f"{store}/facts/run={run}")
    totals_of(rows).write.mode("overwrite").parquet(f"{store}/totals/{run}")
    folders = [n for n in list_names(spark, f"{store}/facts/run={run}") if n.startswith("pop_date=")]

    def add(state: State) -> State:
        days = state.days | {day: [*state.days.get(day, []), f"run={run}/{day}"] for day in folders}
        return state._replace(runs=(*state.runs, run), days=days, totals=(*state.totals, run),
                              top_id=max(state.top_id, top or 0), imported_id=top or 0 if imported else state.imported_id)

    state = commit(spark, store, add)
    return fold_totals(spark, store, state) if len(state.totals) > TOTALS_PARTS else state


def fold_totals(spark: SparkSession, store: str, state: State) -> State:
    """Replace the partial totals by their sum."""
    name = f"sum-{uuid.uuid4().hex}"
    read_totals(spark, store, state).write.parquet(f"{store}/totals/{name}")
    return commit(spark, store, lambda now: now._replace(totals=(name, *(t for t in now.totals if t not in state.totals))))


def import_fact(spark: SparkSession, store: str, fact: DataFrame) -> State:
    """Make a catalog's own fact part of the store, unless it is already."""
    state = read_state(spark, store)
    return state if IMPORT in state.runs else write_run(spark, store, IMPORT, fact_columns(fact), imported=True)


# ------------------------------------------------------------------------------------- compaction
def _day_sizes(spark: SparkSession, store: str, state: State) -> dict[str, tuple[int, int]]:
    """Files and bytes of each day."""
    hadoop, sizes = spark.sparkContext._jvm.org.apache.hadoop.fs, {}
    files = hadoop.Path(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for day, folders in state.days.items():
        found = [s for folder in folders for s in files.listStatus(hadoop.Path(f"{store}/facts/{folder}")) if s.getPath().getName().startswith("part-")]
        sizes[day] = (len(found), sum(s.getLen() for s in found))
    return sizes


def _day_folder() -> Column:
    return F.concat(F.lit("pop_date="), F.coalesce(F.col("pop_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))


def compact(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES) -> State:
    """Merge the files of each day into one, and one more for each full ``file_bytes`` at most.

    Days that already keep to this aren't touched. Runs that are appended meanwhile stay beside the merged files.
    """
    state = read_state(spark, store)
    sizes = _day_sizes(spark, store, state)
    # Merged files are smaller than the sum of their parts, so each is planned at twice the size.
    wanted = {day: 1 + size // (2 * file_bytes) for day, (files, size) in sizes.items() if files > 1 + size // file_bytes}
    if not wanted:
        return state
    old = {day: state.days[day] for day in wanted}
    rows = read_fact(spark, store, state._replace(days=old))
    plan = spark.createDataFrame(list(wanted.items()), "_day string, _files long")  # a row for each day
    run = f"merged-{uuid.uuid4().hex}"
    # Several tasks for each file, so that two files of a day seldom meet in one.
    tasks = min(4 * sum(wanted.values()), max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(s for _, s in sizes.values()) // file_bytes))
    (
        rows.withColumn("_day", _day_folder()).join(F.broadcast(plan), "_day")
        .repartition(int(tasks), "_day", F.pmod(F.xxhash64("popularity_measure_id"), F.col("_files")))
        .sortWithinPartitions("pop_date", "recording_id", "popularity_measure_id").drop("_day", "_files")
        .write.partitionBy("pop_date").parquet(f"{store}/facts/run={run}")
    )

    def replace(now: State) -> State:
        # What another compaction has replaced meanwhile is left to it.
        mine = {day for day, folders in old.items() if set(folders) <= set(now.days[day])}
        return now._replace(days={day: [f"run={run}/{day}", *(f for f in folders if f not in old[day])] if day in mine else folders
                                  for day, folders in now.days.items()})

    return commit(spark, store, replace)


def day_report(spark: SparkSession, store: str) -> DataFrame:
    """Per calendar day of the store: rows, those without a value, distinct recordings, and the files that hold them."""
    fact = read_fact(spark, store)
    # Two small sets of groups: counting two kinds of distinct values at once would copy every row for each of them.
    recordings = fact.groupBy("pop_date", "recording_id").agg(
        F.count(F.lit(1)).alias("measurements"), F.count_if(F.col("value").isNull()).alias("empty_values")).select(
        "pop_date", "measurements", "empty_values", F.col("recording_id").isNotNull().cast("long").alias("recordings"), F.lit(0).alias("files"))
    files = fact.select("pop_date", F.col("_metadata.file_path").alias("file")).distinct().select(
        "pop_date", *(F.lit(0).alias(c) for c in ("measurements", "empty_values", "recordings")), F.lit(1).alias("files"))
    return recordings.unionByName(files).groupBy("pop_date").agg(
        *(F.sum(c).alias(c) for c in ("measurements", "empty_values", "recordings", "files")))
