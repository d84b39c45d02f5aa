"""Read an archive of newline-delimited JSON as one row per line.

Archives arrive either as text files (``.jsonl``, one JSON value per line) or
as a table of lines ``(archive, line_no, value)`` that a collector already
staged in Parquet. Both give the same three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlake.schema import LINES_SCHEMA


def read_text_lines(spark: SparkSession, path: str | list[str],
                    root: str | None = None,
                    line_numbers: bool = True) -> DataFrame:
    """Scan text files (a file, directory or glob), one row per line.

    ``archive`` is the file's path, relative to ``root`` when given. Only
    ``\\n`` ends a line, so a carriage return before it stays in ``value``,
    and blank lines are kept.

    ``line_no`` is the 1-based line number within the file. Files are split
    across tasks, so it is derived without reading any file twice in one
    task: rows of one split carry consecutive ids, and each split starts
    after the lines of the earlier splits of its file (a small aggregate of
    one row per split). Pass ``line_numbers=False`` to skip that work when
    only the contents matter.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    archive = F.col("_metadata.file_path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        archive = F.when(F.startswith(archive, F.lit(prefix)),
                         F.substring(archive, len(prefix) + 1, 1 << 30)
                         ).otherwise(archive)
        # Paths come back as URIs; accept a plain local root as well.
        if not prefix.startswith(("file:", "hdfs:", "s3", "gs:", "abfs")):
            uri_prefix = "file:" + prefix
            archive = F.when(F.startswith(F.col("_metadata.file_path"), F.lit(uri_prefix)),
                             F.substring(F.col("_metadata.file_path"), len(uri_prefix) + 1, 1 << 30)
                             ).otherwise(archive)
    if not line_numbers:
        return text.select(archive.alias("archive"),
                           F.lit(None).cast("bigint").alias("line_no"), "value")
    rows = text.select(archive.alias("archive"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_row"),
                       "value")
    splits = (rows.groupBy("archive", "_split")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = Window.partitionBy("archive").orderBy("_split")
    splits = splits.withColumn("_before", F.sum("_rows").over(earlier) - F.col("_rows"))
    return (rows.join(splits, ["archive", "_split"])
            .select("archive",
                    (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
                    "value"))


def read_line_table(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a staged table of archive lines ``(archive, line_no, value)``.

    Lines are read split by split. With ``partitions`` they are dealt to that
    many tasks first, which pays for a table staged as one large row group.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(path).select(*LINES_SCHEMA.fieldNames())
    return lines.repartition(partitions) if partitions else lines


def read_archive(spark: SparkSession, path: str, fmt: str = "auto",
                 line_numbers: bool = True) -> DataFrame:
    """Read an archive given as text files or as a Parquet table of lines.

    ``fmt`` is ``text``, ``parquet`` or ``auto`` (Parquet when the path ends
    in ``.parquet``).
    """
    if fmt == "auto":
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path, root=path, line_numbers=line_numbers)
    raise ValueError(f"unknown archive format: {fmt}")
