"""Streaming sources of archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.schema import LINES_SCHEMA


def _as_glob(spark: SparkSession, path: str) -> str:
    """A file stream reads folders or globs; a single file becomes a glob of itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def archive_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream archive lines ``(archive, line_no, value)`` as files land in ``path``.

    ``fmt="parquet"`` reads staged tables of lines; ``fmt="text"`` reads
    ``.jsonl`` files, with the file path as ``archive`` and no line number.
    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = _as_glob(spark, path)
    if fmt == "parquet":
        return reader.schema(LINES_SCHEMA).parquet(source).select(*LINES_SCHEMA.fieldNames())
    if fmt == "text":
        return (reader.option("lineSep", "\n").text(source)
                .select(F.col("_metadata.file_path").alias("archive"),
                        F.lit(None).cast("bigint").alias("line_no"), "value"))
    raise ValueError(f"unknown archive format: {fmt}")
