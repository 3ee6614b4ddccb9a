"""Session construction and lineage management."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "airshed", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are naive local station times, so the session zone is pinned to UTC
    to keep casts between naive and zoned timestamps shift-free.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later steps do not re-run its plan.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so
    the result survives the loss of executors. Without a configured folder it
    falls back to a memory-and-disk persist, which Spark recomputes from
    lineage if blocks are lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def store(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's shared checkpoint folder, and read back.

    For large tables that several later steps read: columns are compressed, and each step reads only those that it needs.
    Without a configured folder it does what :func:`cut_lineage` does.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return cut_lineage(df)
    path = work_dir(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own outputs, under the session's shared storage.

    Uses the shared checkpoint folder when the session names one, else the
    SQL warehouse folder. Each call gets a new unique subfolder, so no run
    writes over another's files.
    """
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/airshed-{name}-{uuid.uuid4().hex[:12]}"
