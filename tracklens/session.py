"""Session helpers: a tuned local session for tests and benchmarks, and the shared work folder.

Jobs that must write intermediate or final data (snapshots, catalog tables, stream
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "tracklens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already given to
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one gets a
    fresh private folder, so that tests and single-machine runs work out of the box; a
    cluster session without the setting is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scale_settings(shuffled_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings for jobs whose largest shuffle moves ``shuffled_bytes``.

    That is what remains after filters, column pruning and partial aggregation, usually far less
    than the input.  Shuffles start with about one partition per ``target_partition_bytes`` (at
    least 200) and adaptive execution coalesces them to that advisory size and splits
    skewed ones, so partitions fit comfortably in executor memory whatever the scale.
    """
    partitions = max(200, int(shuffled_bytes // target_partition_bytes) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
