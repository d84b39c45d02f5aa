"""Top-k rankings with a total order, so every result is fully determined.

Strings order by their UTF-8 bytes (Spark's default binary collation), so
ties on a count are broken the same way on every run and layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check_k(k: int) -> None:
    if not isinstance(k, int) or isinstance(k, bool):
        raise TypeError("k must be an integer")
    if k < 0:
        raise ValueError("k must not be negative")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by ``key``'s UTF-8 bytes (a global, range-partitioned sort)."""
    return df.orderBy(F.col(key).asc())


def top_k(counts: DataFrame, key: str, k: int = 10, value: str = "n") -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by ``key`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own best
    ``k`` rows, so only ``k`` rows per task reach the final merge.
    """
    _check_k(k)
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int,
                    value: str = "n", buckets: int = 64) -> DataFrame:
    """For each ``group``, its ``k`` best rows with ``rank`` 1..k.

    Ties on ``value`` are broken by ``key`` ascending. Ranked in two steps
    so that no task sorts a whole group: first the best ``k`` rows within
    each (group, hash bucket of the key), then the best ``k`` of those at
    most ``k * buckets`` candidates per group. A group's top ``k`` always
    lies among its buckets' top ``k``, so the result is exact.
    """
    _check_k(k)
    order = [F.col(value).desc(), F.col(key).asc()]
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (counts.withColumn("_bucket", bucket)
                  .withColumn("_local", F.row_number().over(local))
                  .filter(F.col("_local") <= k))
    final = Window.partitionBy(group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(final))
            .filter(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), key, value))


def top_count_levels(counts: DataFrame, key: str = "hashtag", k: int = 10,
                     value: str = "n") -> DataFrame:
    """The ``k`` highest distinct counts, one key each, by count ascending.

    Keys sharing a count collapse into one row holding the byte-wise
    greatest key, so there may be fewer than ``k`` rows. This is the output
    of a top-k that keeps candidates in a map keyed by count.
    """
    _check_k(k)
    levels = counts.groupBy(value).agg(F.max(key).alias(key))
    return (levels.orderBy(F.col(value).desc()).limit(k)
            .select(key, value).orderBy(value))
