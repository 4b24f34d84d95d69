"""Session settings, the shared working folder and file-system helpers.

Jobs that write intermediate tables (recursive forecasts, upserts, streams)
put them in the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared by all executors (HDFS, S3, a network mount). Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE turns small join sides into
# broadcasts only after their real size is known, coalesces small shuffle
# partitions and splits skewed ones. Co-partitioned joins on a subset of the
# join keys let the series-clustered panel (hash on ``model``) flow through
# joins, aggregates and windows without another shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession, conf: dict | None = None) -> SparkSession:
    """Apply the recommended runtime SQL settings to a session."""
    for key, value in (conf or RECOMMENDED_CONF).items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh temporary folder, set as the session's checkpoint folder; a
    cluster session without it is an error, because a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark)}/panelcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Within it, tables dealt by some of a join's keys are joined without another shuffle.

    Spark otherwise deals them again by all keys, in case few values hold most
    rows. Joins are planned when they run, so store their result inside.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and read it back, which cuts its lineage.

    Later steps read only the columns and row groups they need, and Spark
    knows the stored size when it plans their joins.
    """
    folder = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing an earlier one."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``, in ascending order."""
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def set_modified(spark: SparkSession, path: str, seconds: int) -> None:
    """Set when a file counts as changed, which is the order in which streams read files."""
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, seconds * 1000, -1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
