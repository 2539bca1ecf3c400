"""Session settings and shared working folders.

Jobs that write tables or cut lineage need a reliable, shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; the helpers
here read it from the running session and only pick a private folder when the
session runs in local mode and none was configured.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small
# shuffle partitions, re-plans joins from runtime sizes and splits skewed
# join partitions (one product holds ~10% of all reviews).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Checkpoints of finished rounds leave the shared folder with their DataFrames.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = "local[*]", app: str = "vireo",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` leaves the master to the launcher (spark-submit), and
    without ``shuffle_partitions`` the launcher's or session's number stays.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory.  Only a local-mode session
    without one gets a private temporary folder; a cluster session must name
    a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder before running vireo jobs")
            root = tempfile.mkdtemp(prefix="vireo-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable(df):
    """Materialise ``df`` into the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# Marker file naming a folder as a vireo job's output; only such folders (or
# new or empty ones) are ever written with overwrite.
OUTPUT_MARKER = "_vireo_output"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def claim_output(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as a job output folder, refusing folders that hold anything else.

    A rerun may replace what an earlier run of a job wrote there, but a
    non-empty folder without the marker is never touched.
    """
    fs, jpath, jvm = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(jpath, OUTPUT_MARKER)
    if fs.exists(jpath) and not fs.exists(marker) and len(fs.listStatus(jpath)) > 0:
        raise ValueError(f"{path} holds files that no vireo job wrote; choose an empty or new folder")
    fs.mkdirs(jpath)
    if not fs.exists(marker):
        fs.create(marker, False).close()
    return path
