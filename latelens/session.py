"""Session construction and shared storage locations."""

from __future__ import annotations

import hashlib
import logging
import posixpath
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions and
# turns small shuffled sides into broadcasts only after measuring them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (exact de-duplication keys, running aggregates) lives in
    # RocksDB on executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "latelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from the session: the ``spark.checkpoint.dir`` setting, or
    else the folder given to ``SparkContext.setCheckpointDir`` (Spark keeps
    its own checkpoints in a per-application subfolder of it; job folders go
    beside that, so they outlive the application and a restarted streaming
    job finds its state). Only when neither is set does it fall back to a
    folder inside the SQL warehouse (``spark.sql.warehouse.dir``), which a
    cluster keeps on shared storage, and register that as the checkpoint
    directory. It never uses a machine-local temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = posixpath.dirname(current.rstrip("/"))
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = posixpath.join(warehouse.rstrip("/"), "_latelens_checkpoints")
        log.warning("spark.checkpoint.dir is unset; using %s", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder under the shared directory for ``job`` over ``source``.

    The same job over the same input always maps to the same folder, so a
    rerun replaces its earlier output and a streaming job resumes from its
    saved progress; different inputs never share state.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "latelens", job, digest)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list:
    """The Hadoop file statuses of all paths that ``pattern`` matches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.globStatus(path) or [])


def input_paths(df) -> list[str]:
    """The files that ``df`` reads, written as in the ``_metadata.file_path`` column."""
    jvm = df.sparkSession.sparkContext._jvm
    return [jvm.org.apache.hadoop.fs.Path(name).toString() for name in df.inputFiles()]


def materialize(df, job: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing the job) in a folder every executor can reach. Each call gets
    a folder of its own under ``<shared>/latelens/materialized/``.
    """
    path = _new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_folder(spark: SparkSession, job: str) -> str:
    return posixpath.join(shared_dir(spark), "latelens", "materialized",
                          f"{job}-{uuid.uuid4().hex}")


class Rounds:
    """Stores the table of each round of an iteration in the shared folder.

    ``keep`` writes a table, reads it back and removes the one it wrote before,
    so a long iteration takes the disk of two rounds. Only folders that this
    object made are removed; the last table stays for its readers.
    """

    def __init__(self, job: str):
        self.job = job
        self.path: str | None = None

    def keep(self, df):
        spark, path = df.sparkSession, _new_folder(df.sparkSession, self.job)
        df.write.parquet(path)
        self.remove(spark)
        self.path = path
        return spark.read.parquet(path)

    def remove(self, spark: SparkSession) -> None:
        """Remove the table that ``keep`` returned last, once nothing reads it any more."""
        if self.path:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.path = None
