"""Session settings the operators rely on.

All timestamps are UTC wall-clock times, so the session time zone is UTC. ANSI mode stays on; operators
use ``try_*`` functions where a bad value must become NULL rather than fail the job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A side is broadcast only when its runtime size is below this bound (bytes).
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming dedupe state can grow with the number of distinct payloads; keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cadenza", conf: dict | None = None) -> SparkSession:
    """Return a session with the library's settings; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage is cut with reliable checkpoints into this folder, never with local checkpoints, so a job
    survives the loss of an executor. On a cluster the folder must be set by whoever configures it;
    only a single-machine ``local`` session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        import tempfile

        path = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get()


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the truncated DataFrame."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys):
    """Deal ``df`` by ``keys`` to as many tasks as a shuffle has partitions.

    Spark otherwise merges the partitions of a shuffle up to a compressed size. Rows that compress well then take many times
    that size in the sorts and hash tables of one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def job_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs inside the shared checkpoint folder, used when the caller
    names no output location."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"
