"""Sessions of authors, the spread of retweets and the names behind user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.functions.columns import strict_bigint, tweet_time, utc_day
from tweetlake.operators.ingest import first_complete_records, normalize_tweets
from tweetlake.operators.records import with_user
from tweetlake.session import RoundStore

SESSION_GAP = "30 minutes"


def _joined_spans(spans: DataFrame, keys: list[str | Column], gap: str) -> DataFrame:
    """Spans of one author joined where no more than ``gap`` lies between them."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    limit = F.lag("ended_at").over(order) + F.expr(f"INTERVAL {gap}")
    return (spans.withColumn("opens", F.coalesce((F.col("started_at") > limit).cast("long"), F.lit(1)))
            .withColumn("session", F.sum("opens").over(order))
            .groupBy(*keys, "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"))
            .select("screen_name", "started_at", "ended_at", "n"))


def author_sessions(recs: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``(screen_name, started_at, ended_at, n)``: runs of records with no pause longer than ``gap``.

    Records without a screen name or a readable creation time are left out.
    Sessions are built within each day first and joined across days after, so
    a task never holds more of a busy author than one day's seconds or the
    sessions of those days.
    """
    moments = (with_user(recs).select("screen_name", tweet_time("created_at").alias("started_at"))
               .filter(F.col("screen_name").isNotNull() & F.col("started_at").isNotNull())
               .groupBy("screen_name", "started_at").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("ended_at", F.col("started_at")).withColumn("day", utc_day("started_at")))
    return _joined_spans(_joined_spans(moments, ["screen_name", "day"], gap), ["screen_name"], gap)


def retweet_reach(parsed: DataFrame) -> DataFrame:
    """``(original_id, retweets, accounts, first_at, last_at, in_archive)`` per retweeted tweet.

    ``parsed`` carries ``retweeted_status``. Each tweet counts once, by its
    first record. ``in_archive`` tells whether the original is among the
    tweets. Every tweet gives a row for itself and one for the tweet that it
    repeats, so one pass answers both questions; rows are summed per account
    first, which keeps a tweet that everybody repeats spread over all tasks.
    """
    named = parsed.withColumn("original_id", strict_bigint(F.get_json_object("retweeted_status", "$.id")))
    tweets = first_complete_records(named, ("created_at", "user_id", "original_id"))
    itself = F.struct(F.col("tweet_id").alias("original_id"), F.lit(None).cast("long").alias("account"),
                      F.lit(None).cast("timestamp").alias("at"))
    repeated = F.struct("original_id", F.col("user_id").alias("account"), F.col("created_at").alias("at"))
    per_account = (tweets.select(F.inline(F.array(itself, repeated))).filter(F.col("original_id").isNotNull())
                   .groupBy("original_id", "account")
                   .agg(F.count("at").alias("retweets"), F.min("at").alias("first_at"), F.max("at").alias("last_at")))
    return (per_account.groupBy("original_id")
            .agg(F.sum("retweets").alias("retweets"), F.count("account").alias("accounts"),
                 F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 F.bool_or(F.col("account").isNull()).alias("in_archive"))
            .filter(F.col("retweets") > 0))


def latest_screen_names(parsed: DataFrame) -> DataFrame:
    """``(user_id, screen_name)``: each account's name in its latest complete record.

    Of several names at that moment the least in byte order counts.
    """
    return (normalize_tweets(parsed, keep=("screen_name",)).filter(F.col("screen_name").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by("screen_name", F.struct(-F.unix_micros("created_at"), "screen_name")).alias("screen_name")))


def with_screen_names(tweets: DataFrame, parsed: DataFrame) -> DataFrame:
    """``tweets`` with the latest ``screen_name`` of their author, null where the archive has none.

    The names are written first: Spark then knows their size when it chooses
    the join, and can split the tweets of a very busy account.
    """
    names, _ = RoundStore(tweets.sparkSession, "screen-names").write(latest_screen_names(parsed), "names")
    return tweets.join(names, "user_id", "left").select(*tweets.columns, "screen_name")
