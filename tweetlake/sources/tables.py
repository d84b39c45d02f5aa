"""The typed tweet table: read by schema, written as numbered versions.

A table is a folder of versions ``v00000001``, ``v00000002``, ... each a
complete Parquet snapshot. A writer adds the next version and readers take
the highest version whose write finished (it holds ``_SUCCESS``), so a
reader never sees a half-written table and an interrupted write leaves the
current version untouched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tweetlake.schema import TWEET_COLUMNS, TWEET_TABLE_SCHEMA

_VERSION = re.compile(r"^v(\d{8})$")


def read_tweet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed tweet snapshot (a Parquet folder or file) by its schema."""
    return spark.read.schema(TWEET_TABLE_SCHEMA).parquet(path).select(*TWEET_COLUMNS)


def write_tweets(tweets: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save typed tweets as Parquet (default) or JSON lines; refuses an existing path."""
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unknown format: {fmt}")
    tweets.select(*TWEET_COLUMNS).write.mode("errorifexists").format(fmt).save(path)


def read_tweets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read typed tweets saved by :func:`write_tweets`."""
    if fmt == "json":
        return (spark.read.schema(TWEET_TABLE_SCHEMA)
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(path)
                .select(*TWEET_COLUMNS))
    return read_tweet_table(spark, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path, jvm


def list_versions(spark: SparkSession, table: str) -> list[int]:
    """Finished versions of a table, ascending."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        match = _VERSION.match(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(match.group(1)))
    return sorted(versions)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v{version:08d}"


def current_version_path(spark: SparkSession, table: str) -> str | None:
    versions = list_versions(spark, table)
    return version_path(table, versions[-1]) if versions else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest finished version of a versioned tweet table."""
    path = current_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no finished version in {table}")
    return read_tweet_table(spark, path)


def write_new_version(df: DataFrame, table: str, further: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of ``table``; returns its path.

    ``further`` names columns to keep beside those of the tweet table.

    The highest existing version number, finished or not, is skipped, so a
    version folder is never written twice.
    """
    spark = df.sparkSession
    fs, root, jvm = _fs(spark, table)
    taken = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            match = _VERSION.match(status.getPath().getName())
            if match:
                taken.append(int(match.group(1)))
    path = version_path(table, (max(taken) if taken else 0) + 1)
    df.select(*TWEET_COLUMNS, *further).write.mode("errorifexists").parquet(path)
    return path
