"""Session settings and shared-folder helpers.

The operators work on any SparkSession. ``configure`` sets the options they
are tuned for: adaptive execution with skew splitting, and a planner that
only skips a shuffle when the child is partitioned on *all* grouping keys,
so that a board-level partitioning is never reused for a per-cell
aggregate (one hot board would otherwise land in a single task).
"""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended SQL options to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "gridlens",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the recommended options."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


PARTITION_ROWS = 250_000
MOST_PARTITION_ROWS = 4_000_000


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to partitions of about ``PARTITION_ROWS`` of its ``n_rows`` rows.

    Spark's own number of partitions is fixed, so the memory of a task would grow with the table.
    Up to a number of partitions, Spark writes rows straight to their files; beyond it, a task
    keeps all rows that it reads in memory to sort them. So partitions first grow up to
    ``MOST_PARTITION_ROWS`` before there are more of them than that.
    """
    sc = df.sparkSession.sparkContext
    unsorted = int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    n = max(min(-(-n_rows // PARTITION_ROWS), unsorted), -(-n_rows // MOST_PARTITION_ROWS))
    return df.repartition(max(sc.defaultParallelism, n), *keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Every executor must be able
    to read it, so a machine-local folder is never used as a fallback.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            sc.setCheckpointDir(directory)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return directory


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table below the shared folder and read
    back: the copy survives the loss of any executor, and later plans see its
    real size (a checkpoint would keep the statistics estimated for the
    original plan, which compound across loop rounds). ``replaces`` names an
    earlier result of this function that is no longer needed; its table is
    removed once the new one is complete.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "state")
    df.write.parquet(path)
    if replaces is not None:
        discard(replaces)
    result = spark.read.parquet(path)
    _WRITTEN[result] = path
    return result


def discard(df: DataFrame) -> None:
    """Remove the table behind a result of ``materialize``; any other DataFrame is left alone."""
    path = _WRITTEN.pop(df, None)
    if path is not None:
        delete_path(df.sparkSession, path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code has written in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
