"""Named streaming queries: run a stream over a dataset folder's archive
until every line has arrived, and return the final published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.plans.inputs import ARCHIVE, table_path
from tweetlake.session import fresh_dir
from tweetlake.streaming import jobs as J
from tweetlake.streaming.publish import EpochTables
from tweetlake.streaming.sources import archive_stream


def _run(spark: SparkSession, data_dir: str, purpose: str, start) -> tuple[str, str]:
    root = fresh_dir(spark, purpose)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    lines = archive_stream(spark, table_path(data_dir, ARCHIVE))
    query = start(lines, out, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{purpose} stream failed: {query.exception()}")
    return out, checkpoint


def _counts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    out, _ = _run(spark, data_dir, f"streaming_{kind}_counts",
                  lambda lines, out, ck: J.start_running_counts(lines, kind, out, ck,
                                                                available_now=True))
    return J.latest_table(spark, out, "totals")


def streaming_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir, "hashtag")


def streaming_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir, "language")


def streaming_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir, "country")


def streaming_user_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir, "user")


def streaming_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _run(spark, data_dir, "streaming_top_hashtags",
                  lambda lines, out, ck: J.start_running_top_hashtags(lines, out, ck, k=10,
                                                                      available_now=True))
    return J.latest_table(spark, out, "top")


def streaming_normalize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _run(spark, data_dir, "streaming_normalize_archive",
                  lambda lines, out, ck: J.start_normalize(lines, out, ck, available_now=True))
    return J.normalized_tweets(spark, out)


def streaming_windowed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _run(spark, data_dir, "streaming_windowed_hashtag_counts",
                  lambda lines, out, ck: J.start_hourly_hashtag_counts(
                      lines, out, ck, available_now=True))
    return spark.read.schema("hour timestamp, hashtag string, n bigint").parquet(out)


def streaming_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _run(spark, data_dir, "streaming_trending_hashtags",
                  lambda lines, out, ck: J.start_trending_hashtags(
                      lines, out, ck, available_now=True))
    scores = EpochTables(out).read(spark, "scores")
    if scores is None:
        return spark.createDataFrame(
            [], "hour timestamp, hashtag string, n bigint, baseline double, ratio double")
    return scores.filter(F.col("trending")).drop("trending")
