"""Keep the typed tweet table current: re-stores, merges and deletions.

Every operator here resolves a tweet id's versions with one grouped
``max_by``, which Spark aggregates partially before the shuffle, so a tweet
stored many times never gathers its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.columns import strict_bigint
from tweetlake.schema import TWEET_COLUMNS


# Versions of a tweet are ranked by retweet_count; equal counts fall back to
# the remaining columns, so the kept row never depends on the data layout.
_TIE_BREAK = ("created_at", "text", "user_id", "lang", "country", "hashtags")


def _latest(rows: DataFrame, *first: str) -> DataFrame:
    """One row per tweet_id: the largest retweet_count, then ``first``.

    The greatest of one struct per group is a partial aggregate, so copies
    of a tweet are reduced inside each task before the shuffle.
    """
    ranked = F.struct(F.col("retweet_count").alias("_rc"), *[F.col(c) for c in first],
                      *[F.col(c).alias(f"_{c}") for c in _TIE_BREAK],
                      F.struct(*[F.col(c) for c in TWEET_COLUMNS]).alias("row"))
    return (rows.groupBy("tweet_id").agg(F.max(ranked).alias("best"))
            .select("best.row.*"))


def current_tweets(stored: DataFrame) -> DataFrame:
    """One current row per tweet id: the re-store with the largest
    retweet_count (exact copies collapse into one)."""
    return _latest(stored.select(*TWEET_COLUMNS))


def upsert_tweets(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new typed tweets into a stored table, one row per tweet id.

    The version with the largest retweet_count wins; on a tie the incoming
    version wins over the stored one. Merging the same incoming rows again
    changes nothing.
    """
    both = (stored.select(*TWEET_COLUMNS, F.lit(0).alias("_incoming"))
            .unionByName(incoming.select(*TWEET_COLUMNS, F.lit(1).alias("_incoming"))))
    return _latest(both, "_incoming")


def deleted_ids(parsed_with_delete: DataFrame) -> DataFrame:
    """Distinct tweet ids named by delete notices (``delete.status.id``).

    Needs a parse with the raw ``delete`` field. Notices without a readable
    id delete nothing.
    """
    notice_id = strict_bigint(F.get_json_object(F.col("delete"), "$.status.id"))
    return (parsed_with_delete.filter(F.col("is_delete"))
            .select(notice_id.alias("tweet_id"))
            .filter(F.col("tweet_id").isNotNull())
            .distinct())


def apply_deletes(tweets: DataFrame, deleted: DataFrame) -> DataFrame:
    """Remove every row whose tweet_id is deleted; all else is unchanged.

    A left anti join on tweet_id. The notice side grows with the archive, so
    no broadcast is forced: adaptive execution broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    return tweets.join(deleted, "tweet_id", "left_anti").select(*TWEET_COLUMNS)


def hashtag_totals_all_sources(stored: DataFrame, first_records: DataFrame) -> DataFrame:
    """All-time hashtag totals from the stored table and the new archive.

    ``stored`` is reduced to one current row per tweet id and counts every
    non-null tag; ``first_records`` (one record per tweet id from the
    archive) counts only tweet ids the stored table does not hold, with a
    null tag text counted as 'null'.
    """
    current = current_tweets(stored)
    stored_tags = (current.select(F.explode("hashtags").alias("hashtag"))
                   .filter(F.col("hashtag").isNotNull()))
    known = stored.select("tweet_id").distinct()
    new = first_records.join(known, "tweet_id", "left_anti")
    new_tags = (new.select(F.explode("hashtags").alias("hashtag"))
                .select(F.coalesce("hashtag", F.lit("null")).alias("hashtag")))
    return (stored_tags.unionByName(new_tags)
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
