"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for tables with large binary values. Document bodies run to
# hundreds of kilobytes, so a default Arrow batch of 10,000 rows sent to a
# Python helper, or a default Parquet reader batch of 4,096 rows, could need
# gigabytes; these bound both. Apply them on a cluster too.
LARGE_VALUE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "labourlake") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder
    for key, value in LARGE_VALUE_CONF.items():
        builder = builder.config(key, value)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Sinks and stateful jobs write under it, so every executor sees the same
    files. It is read from the session and never invented here: a job that
    needs it fails with a clear message when it is missing.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/labourlake/{name}-{uuid.uuid4().hex[:12]}"
