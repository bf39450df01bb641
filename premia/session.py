"""Session helpers.

Reporting dates are UTC calendar dates, and Spark derives dates from timestamps in
the session time zone, so every job pins the session zone to UTC before it plans.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

REPORTING_SESSION_ZONE = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Make date extraction from timestamps follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != REPORTING_SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", REPORTING_SESSION_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run-scoped intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (or the directory set on the
    SparkContext), which must be shared storage. Only when neither is set, as in
    local runs, a fresh folder under the system temp dir is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared checkpoint folder"
        )
    local_dir = tempfile.mkdtemp(prefix="premia-checkpoints-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def local_session(app_name: str = "premia", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (for development and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", REPORTING_SESSION_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("PREMIA_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
