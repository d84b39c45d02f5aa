"""Count files: ``key<TAB>count`` text lines, and one-key-per-line files.

These are the files earlier runs saved and later runs merge. Keys may hold
spaces and non-ASCII letters (``United States``), the empty string or the
word ``null``; only the first tab separates key from count, so such keys
survive a round trip. Keys holding a tab or line break do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.functions.columns import key_text

_TAB = "\t"


def split_count_line(value: Column) -> tuple[Column, Column]:
    """Split a count line at its first tab into (key, count).

    The count is the rest of the line without surrounding spaces, tabs and
    carriage returns, read as a decimal 64-bit integer; it is NULL when the
    line has no tab or the rest is not such a number.
    """
    tab_at = F.instr(value, _TAB)
    key = F.when(tab_at > 0, F.substring(value, F.lit(1), tab_at - 1)).otherwise(value)
    rest = F.when(tab_at > 0, F.btrim(F.substring(value, tab_at + 1, F.lit(1 << 30)), F.lit(" \t\r")))
    count = F.when(rest.rlike(r"^[+-]?[0-9]{1,19}$"), rest.try_cast("bigint"))
    return key, count


def _sorted(lines: DataFrame, order: list[Column], single_file: bool) -> DataFrame:
    # Sorting after the rows are in one partition keeps their order wherever
    # the tasks run; merging sorted partitions afterwards would not.
    return lines.repartition(1).sortWithinPartitions(*order) if single_file else lines.orderBy(*order)


def write_counts(counts: DataFrame, path: str, key: str, value: str = "n",
                 single_file: bool = True, order: list[Column] | None = None) -> None:
    """Write ``key<TAB>count`` lines, sorted, with no header or quoting.

    Lines are sorted by key bytes unless ``order`` is given (a top-k writes
    its own order). With ``single_file`` one task sorts and writes all lines,
    spilling to disk as needed. Without it the sort is range-partitioned:
    every range is its own part file and the parts, in name order, form the
    sorted whole. An existing path is refused.
    """
    lines = _sorted(counts.select(F.col(key), F.col(value)),
                    order if order is not None else [F.col(key).asc()], single_file)
    rendered = lines.select(
        F.concat(key_text(key), F.lit(_TAB), F.col(value).cast("string")).alias("value"))
    rendered.write.mode("errorifexists").text(path)


def write_keys(keys: DataFrame, path: str, key: str, single_file: bool = True) -> None:
    """Write one key per line, sorted by bytes, with no tab or count."""
    rendered = _sorted(keys.select(key_text(key).alias("value")), [F.col("value").asc()], single_file)
    rendered.write.mode("errorifexists").text(path)


def read_count_text(spark: SparkSession, path: str) -> DataFrame:
    """Read saved count files as lines ``(run, line_no, value)``.

    ``run`` is the file path; ``line_no`` the 1-based line within it.
    """
    from tweetlake.sources.lines import read_text_lines

    lines = read_text_lines(spark, path, root=path)
    return lines.withColumnRenamed("archive", "run")


def read_counts(spark: SparkSession, path: str, key: str = "key",
                value: str = "n") -> DataFrame:
    """Read a ``key<TAB>count`` file back into ``(key, n)`` rows.

    Lines whose count cannot be read keep a NULL count.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    k, n = split_count_line(F.col("value"))
    return text.select(k.alias(key), n.alias(value))


def read_keys(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """Read a one-key-per-line file back."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias(key))
