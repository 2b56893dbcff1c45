"""Session helpers: sensible defaults and a reliable checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "countyhealth", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making the session use it.

    The cluster names the folder in ``spark.checkpoint.dir``.  Only a local
    session, whose executors share the machine, may fall back to a fresh
    temporary folder when the setting is absent.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="countyhealth-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def tell_case_apart(spark: SparkSession) -> None:
    """Make the session's column names case-sensitive.

    Reason texts become column names and may differ only in case; such a table cannot be written otherwise.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")


def materialize(df, name: str = "step"):
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    Used where a result feeds several jobs (label discovery, then the pivot)
    so the expensive upstream scan and parse run once, and where iterative
    loops would otherwise grow the plan without bound.  The table is written
    in one pass (``Dataset.checkpoint`` would compute an unpersisted plan
    twice) and lives in the shared folder, so it survives the loss of any
    executor.  Each call writes a new folder of its own.
    """
    root = checkpoint_dir(df.sparkSession).rstrip("/")
    path = f"{root}/tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
