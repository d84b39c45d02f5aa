"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tweetlake job relies on. Times are UTC throughout; AQE
# coalesces the shuffle of small count tables and splits skewed partitions
# (one account writes a tenth of all lines, a few tags dominate).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming totals keep one state row per key; RocksDB keeps that state
    # off the JVM heap, so millions of tags do not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tweetlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with tweetlake's defaults applied.

    ``master`` is only set when given, so spark-submit keeps control of it
    on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a local master with no setting, a fresh folder is made
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or an object store)")
    root = tempfile.mkdtemp(prefix="tweetlake-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return os.path.join(checkpoint_root(spark), "tweetlake", purpose,
                        uuid.uuid4().hex)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class RoundStore:
    """Writes the tables of an iterative job below the shared folder.

    Each round's table is written once as Parquet and read back, which cuts
    the lineage (a lost executor costs at most one round) without computing
    the round twice. Metrics passed to :meth:`write` are observed during that
    same write. Folders a store wrote are removed once a later round
    replaces them or on request; nothing else is ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._rounds = 0
        self._owned: dict[str, str] = {}

    def write(self, df, name: str, metrics=None):
        """Write ``df`` as the newest version of ``name``; return (table, metrics)."""
        from pyspark.sql import Observation

        self._rounds += 1
        path = f"{self.root}/{name}-{self._rounds:05d}"
        observed = None
        if metrics:
            observed = Observation(f"{name}-{self._rounds}")
            df = df.observe(observed, *metrics)
        df.write.mode("errorifexists").parquet(path)
        table = self.spark.read.parquet(path)
        self.drop(name)
        self._owned[name] = path
        return table, (observed.get if observed is not None else {})

    def drop(self, *names: str) -> None:
        """Remove tables that this store wrote and nothing reads any more."""
        for name in names:
            if path := self._owned.pop(name, None):
                fs, hadoop_path = _hadoop_fs(self.spark, path)
                fs.delete(hadoop_path, True)
