"""Exactly-once outputs of ``foreachBatch`` micro-batches.

A micro-batch may run again after a failure. Each run of an epoch writes its
tables into a fresh attempt folder and then a commit marker naming that
attempt; readers take, for every epoch, the first committed attempt. So a
replayed epoch is never counted twice, and nothing already written is
removed or overwritten.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMIT = re.compile(r"^epoch=(\d+)-attempt=([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


class EpochTables:
    """Named tables written once per epoch below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _path(self, name: str, epoch: int, attempt: str) -> str:
        return f"{self.root}/{name}/epoch={epoch:010d}-attempt={attempt}"

    def write(self, epoch: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of one epoch, then commit them together."""
        if not tables:
            return
        spark = next(iter(tables.values())).sparkSession
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self._path(name, epoch, attempt))
        fs, _, jvm = _fs(spark, self.root)
        marker = jvm.org.apache.hadoop.fs.Path(
            f"{self.root}/_commits/epoch={epoch:010d}-attempt={attempt}")
        fs.create(marker, False).close()

    def committed(self, spark: SparkSession) -> dict[int, str]:
        """Epoch number to the attempt readers use (the first committed)."""
        fs, _, jvm = _fs(spark, self.root)
        commits = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not fs.exists(commits):
            return {}
        chosen: dict[int, tuple[int, str]] = {}
        for status in fs.listStatus(commits):
            match = _COMMIT.match(status.getPath().getName())
            if match:
                epoch, attempt = int(match.group(1)), match.group(2)
                stamp = status.getModificationTime()
                if epoch not in chosen or (stamp, attempt) < chosen[epoch]:
                    chosen[epoch] = (stamp, attempt)
        return {epoch: attempt for epoch, (_, attempt) in chosen.items()}

    def has_epoch(self, spark: SparkSession, epoch: int) -> bool:
        return epoch in self.committed(spark)

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame | None:
        """Union of the committed attempts of table ``name`` over all epochs."""
        paths = [self._path(name, epoch, attempt)
                 for epoch, attempt in sorted(self.committed(spark).items())]
        if not paths:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(*paths)

    def latest(self, spark: SparkSession, name: str, schema=None) -> DataFrame | None:
        """Table ``name`` as written by the newest committed epoch."""
        committed = self.committed(spark)
        if not committed:
            return None
        epoch = max(committed)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self._path(name, epoch, committed[epoch]))
