"""Normalise parsed archive lines into the typed tweet table.

A record is *complete* when ``id``, ``user.id`` and ``retweet_count`` read as
64-bit integers, ``created_at`` reads as 'Mon Mar 02 02:24:00 +0000 2020',
and ``text`` and ``entities.hashtags`` are present. Complete records become
rows of the tweet table; every other line is rejected with a reason, tested
in the order corrupt, delete, incomplete, so each line lands in exactly one
class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.columns import strict_bigint, tweet_time
from tweetlake.schema import TWEET_COLUMNS

CLASSES = ("tweets", "deletes", "corrupt", "incomplete")


def typed_fields(parsed: DataFrame) -> DataFrame:
    """Add the typed tweet columns and the line ``reason`` (NULL if accepted)."""
    typed = parsed.select(
        *parsed.columns,
        strict_bigint("id").alias("tweet_id"),
        tweet_time("created_at").alias("created_ts"),
        strict_bigint("user_id").alias("user_id_long"),
        strict_bigint("retweet_count").alias("retweet_count_long"),
    )
    complete = (F.col("tweet_id").isNotNull() & F.col("created_ts").isNotNull()
                & F.col("text").isNotNull() & F.col("user_id_long").isNotNull()
                & F.col("retweet_count_long").isNotNull() & F.col("hashtags").isNotNull())
    reason = (F.when(F.col("is_corrupt"), F.lit("corrupt"))
              .when(F.col("is_delete"), F.lit("delete"))
              .when(~complete, F.lit("incomplete")))
    return typed.withColumn("reason", reason)


def _tweet_row() -> list[Column]:
    return [
        F.col("tweet_id"),
        F.col("created_ts").alias("created_at"),
        F.col("text"),
        F.col("user_id_long").alias("user_id"),
        F.col("retweet_count_long").alias("retweet_count"),
        F.col("hashtags"),
        F.col("lang"),
        F.col("country"),
    ]


def normalize_tweets(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete records as typed tweet rows; repeated lines stay repeated."""
    return (typed_fields(parsed).filter(F.col("reason").isNull())
            .select(*keep, *_tweet_row()))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Every line that is not a complete record: ``(archive, line_no, value, reason)``."""
    return (typed_fields(parsed).filter(F.col("reason").isNotNull())
            .select("archive", "line_no", "value", "reason"))


def _class_counts() -> list[Column]:
    reason = F.col("reason")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("tweets"),
        F.count_if(reason == "delete").alias("deletes"),
        F.count_if(reason == "corrupt").alias("corrupt"),
        F.count_if(reason == "incomplete").alias("incomplete"),
    ]


def ingest_stats(parsed: DataFrame) -> DataFrame:
    """One row: lines, tweets, deletes, corrupt and incomplete.

    The classes partition the lines: tweets + deletes + corrupt + incomplete
    equals lines.
    """
    return typed_fields(parsed).agg(*_class_counts())


def archive_quality_report(parsed: DataFrame) -> DataFrame:
    """Per archive file: its lines and their counts per class."""
    return typed_fields(parsed).groupBy("archive").agg(*_class_counts())


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Every line with its typed tweet columns and reason, for writers that
    split one scan into the tweet table, the rejects and the counts."""
    return typed_fields(parsed).select("archive", "line_no", "value", "reason", *_tweet_row())


def tweet_rows(classified: DataFrame) -> DataFrame:
    """The accepted rows of :func:`classify_lines`, as tweet table rows."""
    return classified.filter(F.col("reason").isNull()).select(*TWEET_COLUMNS)


def duplicate_tweet_ids(parsed: DataFrame) -> DataFrame:
    """Tweet ids carried by two or more complete records.

    ``copies`` counts the records, ``distinct_lines`` their distinct
    (archive, line_no) positions, so re-sent tweets and repeated rows are
    told apart. Aggregated per (tweet_id, position) first, which keeps the
    second aggregate to one row per position.
    """
    tweets = normalize_tweets(parsed, keep=("archive", "line_no"))
    per_line = tweets.groupBy("tweet_id", "archive", "line_no").agg(F.count(F.lit(1)).alias("c"))
    return (per_line.groupBy("tweet_id")
            .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("distinct_lines"))
            .filter(F.col("copies") >= 2))


def first_complete_records(parsed: DataFrame, columns: tuple[str, ...] = tuple(TWEET_COLUMNS)
                           ) -> DataFrame:
    """For each tweet id among complete records, the one with the least
    (archive, line_no); archive compares by bytes.

    Returns ``tweet_id`` and ``columns`` of that record, which may be further
    columns of ``parsed``; name only the columns needed, since they travel
    through the shuffle. ``min_by`` is a
    partial-aggregatable function, so a tweet re-sent many times never
    gathers its copies in one place.
    """
    wanted = ["tweet_id"] + [c for c in columns if c != "tweet_id"]
    further = [c for c in wanted if c not in TWEET_COLUMNS]
    tweets = normalize_tweets(parsed, keep=("archive", "line_no", *further))
    first = (tweets.groupBy("tweet_id")
             .agg(F.min_by(F.struct(*[F.col(c) for c in wanted]),
                           F.struct("archive", "line_no")).alias("row")))
    return first.select("row.*")


def distinct_tweet_hashtag_counts(parsed: DataFrame) -> DataFrame:
    """Hashtag occurrences with each tweet id counted once (its first record)."""
    first = first_complete_records(parsed, ("hashtags",))
    tags = first.select(F.explode("hashtags").alias("hashtag"))
    return (tags.select(F.coalesce("hashtag", F.lit("null")).alias("hashtag"))
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
