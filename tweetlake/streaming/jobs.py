"""Streaming jobs: running counts, top-k, normalisation, hourly windows, trends.

All of them parse each arriving line once with the batch parser and reuse
the batch operators, so a streamed answer equals the batch answer over the
same lines. Progress lives in the query's checkpoint folder: a stopped job
restarts from its last committed micro-batch without losing or recounting
rows. Outputs are published per micro-batch through
:class:`~tweetlake.streaming.publish.EpochTables` (exactly once) or the
file sink (exactly once through its own log).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlake.functions.columns import tweet_time
from tweetlake.operators import counts as C
from tweetlake.operators.ingest import classify_lines, tweet_rows
from tweetlake.operators.ranking import top_k
from tweetlake.operators.records import hashtag_occurrences, records
from tweetlake.schema import TWEET_TABLE_SCHEMA
from tweetlake.sources.parse import parse_archive
from tweetlake.streaming.publish import EpochTables

COUNTERS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "hashtag": (C.hashtag_counts, "hashtag"),
    "language": (C.language_counts, "lang"),
    "country": (C.country_counts, "country"),
    "user": (C.user_tweet_counts, "screen_name"),
}


def _start(stream_df: DataFrame, mode: str, handler, checkpoint: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (stream_df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def running_counts(lines: DataFrame, kind: str) -> DataFrame:
    """The streaming aggregate ``(key, n)`` of one kind of count."""
    counter, _ = COUNTERS[kind]
    return counter(records(parse_archive(lines)))


def start_running_counts(lines: DataFrame, kind: str, out: str, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep totals of ``kind`` (hashtag, language, country or user) current.

    After each micro-batch the full updated table is published as table
    ``totals`` of ``out``; read it with :func:`latest_table`.
    """
    tables = EpochTables(out)

    def publish(batch: DataFrame, epoch: int) -> None:
        if tables.has_epoch(batch.sparkSession, epoch):
            return
        tables.write(epoch, {"totals": batch})

    return _start(running_counts(lines, kind), "complete", publish, checkpoint,
                  available_now, processing_time)


def start_running_top_hashtags(lines: DataFrame, out: str, checkpoint: str, k: int = 10,
                               available_now: bool = False,
                               processing_time: str | None = None) -> StreamingQuery:
    """Keep the ``k`` most used hashtags current, published as table ``top``.

    The running totals live in the query's state; each micro-batch ranks
    them (each task keeps only its best ``k``) and publishes the top ``k``.
    """
    tables = EpochTables(out)

    def publish(batch: DataFrame, epoch: int) -> None:
        if tables.has_epoch(batch.sparkSession, epoch):
            return
        tables.write(epoch, {"top": top_k(batch, "hashtag", k)})

    return _start(running_counts(lines, "hashtag"), "complete", publish, checkpoint,
                  available_now, processing_time)


def latest_table(spark, out: str, name: str) -> DataFrame | None:
    """The newest published version of table ``name`` of a streaming job."""
    return EpochTables(out).latest(spark, name)


def start_normalize(lines: DataFrame, out: str, checkpoint: str,
                    available_now: bool = False,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append accepted tweets, quarantined lines and per-batch class counts.

    Each micro-batch is parsed once; its tweets go to table ``tweets``, every
    other line with its reason to ``quarantine`` and its counts per class to
    ``batch_stats``, all committed together exactly once.
    """
    tables = EpochTables(out)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if tables.has_epoch(spark, epoch):
            return
        classified = classify_lines(parse_archive(batch)).persist()
        try:
            reason = F.col("reason")
            stats = classified.agg(
                F.lit(epoch).cast("bigint").alias("batch"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(reason.isNull()).alias("tweets"),
                F.count_if(reason == "delete").alias("deletes"),
                F.count_if(reason == "corrupt").alias("corrupt"),
                F.count_if(reason == "incomplete").alias("incomplete"))
            tables.write(epoch, {
                "tweets": tweet_rows(classified),
                "quarantine": classified.filter(reason.isNotNull())
                .select("archive", "line_no", "value", "reason"),
                "batch_stats": stats,
            })
        finally:
            classified.unpersist()

    return _start(lines, "append", handle, checkpoint, available_now, processing_time)


def normalized_tweets(spark, out: str) -> DataFrame:
    """Every tweet the streaming normaliser has committed."""
    df = EpochTables(out).read(spark, "tweets", TWEET_TABLE_SCHEMA)
    return df if df is not None else spark.createDataFrame([], TWEET_TABLE_SCHEMA)


def hourly_hashtag_counts(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Streaming hashtag counts per hour of creation ``(hour, hashtag, n)``.

    An hour is closed, and its counts emitted once, when the event-time
    watermark (the latest creation time seen minus ``lateness``) passes its
    end; records arriving for a closed hour are dropped.
    """
    recs = records(parse_archive(lines)).withColumn("created", tweet_time("created_at"))
    occ = hashtag_occurrences(recs.filter(F.col("created").isNotNull()), "created")
    return (occ.withWatermark("created", lateness)
            .groupBy(F.window("created", "1 hour"), "hashtag")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("hour"), "hashtag", "n"))


def start_hourly_hashtag_counts(lines: DataFrame, out: str, checkpoint: str,
                                lateness: str = "2 hours", available_now: bool = False,
                                processing_time: str | None = None) -> StreamingQuery:
    """Append closed hourly hashtag counts to the Parquet folder ``out``."""
    writer = (hourly_hashtag_counts(lines, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def score_trends(closed: DataFrame, history: DataFrame | None, history_hours: int = 24,
                 factor: float = 3.0, min_count: int = 5) -> DataFrame:
    """Score newly closed hourly counts against the tag's previous hours.

    ``baseline`` is the tag's mean count over the ``history_hours`` hours
    before (missing hours count as zero), ``ratio`` is
    ``(n + 1) / (baseline + 1)``, and a tag is ``trending`` when it was used
    at least ``min_count`` times in the hour and ``ratio >= factor``.

    Each closed row looks up exactly its ``history_hours`` earlier hours
    through an equi-join on (hashtag, hour), so the work per row is bounded
    whatever the tag's total history.
    """
    lookup = closed if history is None else history.unionByName(closed)
    lookup = lookup.select("hashtag", F.col("hour").alias("prev_hour"), F.col("n").alias("prev_n"))
    wanted = closed.select(
        "hour", "hashtag", "n",
        F.explode(F.sequence(F.lit(1), F.lit(history_hours))).alias("back"))
    wanted = wanted.withColumn("prev_hour", F.col("hour") - F.make_dt_interval(hours=F.col("back")))
    joined = wanted.join(lookup, ["hashtag", "prev_hour"], "left")
    scored = (joined.groupBy("hour", "hashtag", "n")
              .agg((F.coalesce(F.sum("prev_n"), F.lit(0)) / F.lit(float(history_hours)))
                   .alias("baseline")))
    ratio = (F.col("n") + 1) / (F.col("baseline") + 1)
    return scored.select("hour", "hashtag", "n", "baseline", ratio.alias("ratio"),
                         ((F.col("n") >= min_count) & (ratio >= factor)).alias("trending"))


def start_trending_hashtags(lines: DataFrame, out: str, checkpoint: str,
                            lateness: str = "2 hours", history_hours: int = 24,
                            factor: float = 3.0, min_count: int = 5,
                            available_now: bool = False,
                            processing_time: str | None = None) -> StreamingQuery:
    """Flag hashtags whose use in a just-closed hour rises over their recent rate.

    Closed hourly counts are appended to table ``hourly`` and their scores
    (see :func:`score_trends`) to table ``scores`` of ``out``.
    """
    tables = EpochTables(out)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if tables.has_epoch(spark, epoch):
            return
        closed = batch.persist()
        try:
            history = tables.read(spark, "hourly")
            earliest = closed.agg(F.min("hour")).first()[0]
            if earliest is None:
                return
            if history is not None:
                # Only the hours a newly closed hour looks back at; the
                # filter reaches the Parquet scan as a min/max statistic test.
                since = earliest - dt.timedelta(hours=history_hours)
                history = history.filter(F.col("hour") >= F.lit(since))
            scores = score_trends(closed, history, history_hours, factor, min_count)
            tables.write(epoch, {"hourly": closed, "scores": scores})
        finally:
            closed.unpersist()

    return _start(hourly_hashtag_counts(lines, lateness), "append", handle, checkpoint,
                  available_now, processing_time)
