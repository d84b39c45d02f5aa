"""Grouped counts over archive records.

Every count is a ``groupBy`` (never a global aggregate), so a question with
no match gives no row rather than a zero. Spark plans each as a partial
aggregate before the shuffle and a final one after it, so hot keys (one
account writes a tenth of all lines, a few tags dominate) are summed inside
each task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.columns import archive_hour, key_text, tweet_time, utc_day, utc_hour
from tweetlake.operators.records import (
    by_hashtag,
    by_user,
    hashtag_occurrences,
    with_lang,
    with_place,
    with_user,
)


def _count(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def country_counts(recs: DataFrame) -> DataFrame:
    """Records per place country: ``(country, n)``.

    Only records with a place object count; authorless records count too.
    A null or missing country is the key 'null'; '' is a key of its own.
    """
    return _count(with_place(recs).select(key_text("country").alias("country")), "country")


def language_counts(recs: DataFrame) -> DataFrame:
    """Records per top-level language: ``(lang, n)``.

    Records without a ``lang`` key (limit notices) are skipped; a JSON null
    is the key 'null'; 'und' is an ordinary value.
    """
    return _count(with_lang(recs).select(key_text("lang").alias("lang")), "lang")


def user_tweet_count(recs: DataFrame, screen_name: str) -> DataFrame:
    """Records written by one screen name: zero or one row ``(screen_name, n)``."""
    return _count(by_user(recs, screen_name).select("screen_name"), "screen_name")


def user_tweet_counts(recs: DataFrame) -> DataFrame:
    """Records per author screen name for all authors: ``(screen_name, n)``."""
    return _count(with_user(recs).select(key_text("screen_name").alias("screen_name")),
                  "screen_name")


def hashtag_counts(recs: DataFrame) -> DataFrame:
    """Occurrences of every hashtag: ``(hashtag, n)``, true totals."""
    return _count(hashtag_occurrences(recs).select("hashtag"), "hashtag")


def user_hashtags(recs: DataFrame, screen_name: str) -> DataFrame:
    """Occurrences of each hashtag in one author's records: ``(hashtag, n)``."""
    return _count(hashtag_occurrences(by_user(recs, screen_name)).select("hashtag"), "hashtag")


def hashtag_frequency(recs: DataFrame, tag: str) -> DataFrame:
    """Occurrences of one hashtag: zero or one row ``(hashtag, n)``.

    The tag is matched as written: no '#' stripping, no case folding.
    """
    occ = hashtag_occurrences(by_hashtag(recs, tag)).filter(F.col("hashtag") == F.lit(tag))
    return _count(occ.select("hashtag"), "hashtag")


def hashtag_users(recs: DataFrame, tag: str) -> DataFrame:
    """Distinct authors of records carrying one hashtag: ``(screen_name)``."""
    return (with_user(by_hashtag(recs, tag))
            .select(key_text("screen_name").alias("screen_name"))
            .distinct())


def user_hashtag_counts(recs: DataFrame) -> DataFrame:
    """Occurrences per (author, hashtag) for all authors at once."""
    return _count(hashtag_occurrences(recs).select("screen_name", "hashtag"),
                  "screen_name", "hashtag")


def hashtag_user_counts(recs: DataFrame) -> DataFrame:
    """Per hashtag: occurrences ``n`` and distinct authors ``users``.

    Counted in two aggregates: first per (hashtag, author), which spreads a
    hot tag over many shuffle keys, then per hashtag over that much smaller
    table. No task ever holds a tag's set of authors.
    """
    per_user = _count(hashtag_occurrences(recs).select("hashtag", "screen_name"),
                      "hashtag", "screen_name")
    return (per_user.groupBy("hashtag")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users")))


def country_language_counts(recs: DataFrame) -> DataFrame:
    """Records per (place country, language), for records with both."""
    rows = with_lang(with_place(recs)).select(key_text("country").alias("country"),
                                              key_text("lang").alias("lang"))
    return _count(rows, "country", "lang")


def hashtag_counts_by_country(recs: DataFrame) -> DataFrame:
    """Hashtag occurrences per place country, for records with a place."""
    occ = hashtag_occurrences(with_place(recs), "country")
    return _count(occ.select(key_text("country").alias("country"), "hashtag"),
                  "country", "hashtag")


def hashtag_counts_by_language(recs: DataFrame) -> DataFrame:
    """Hashtag occurrences per language, for records with a ``lang`` key."""
    occ = hashtag_occurrences(with_lang(recs), "lang")
    return _count(occ.select(key_text("lang").alias("lang"), "hashtag"), "lang", "hashtag")


def _dated(recs: DataFrame) -> DataFrame:
    """Records with a readable creation time, as ``created``."""
    return recs.withColumn("created", tweet_time("created_at")).filter(F.col("created").isNotNull())


def daily_hashtag_counts(recs: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC day of creation: ``(day, hashtag, n)``."""
    occ = hashtag_occurrences(_dated(recs), "created")
    return _count(occ.select(utc_day("created").alias("day"), "hashtag"), "day", "hashtag")


def hourly_language_counts(recs: DataFrame) -> DataFrame:
    """Records per UTC hour of creation and language: ``(hour, lang, n)``."""
    rows = with_lang(_dated(recs)).select(utc_hour("created").alias("hour"),
                                          key_text("lang").alias("lang"))
    return _count(rows, "hour", "lang")


def daily_tweet_counts(recs: DataFrame) -> DataFrame:
    """Per UTC day of creation: records and distinct non-null screen names.

    Distinct authors are counted after a (day, author) aggregate, so no task
    holds a day's set of names.
    """
    per_author = (with_user(_dated(recs))
                  .groupBy(utc_day("created").alias("day"), "screen_name")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_author.groupBy("day")
            .agg(F.sum("n").alias("tweets"), F.count("screen_name").alias("authors")))


def hashtag_first_seen(recs: DataFrame) -> DataFrame:
    """Per hashtag: first and last creation time of records carrying it, and n."""
    occ = hashtag_occurrences(_dated(recs), "created")
    return (occ.groupBy("hashtag")
            .agg(F.min("created").alias("first_seen"), F.max("created").alias("last_seen"),
                 F.count(F.lit(1)).alias("n")))


def hashtag_pairs(recs: DataFrame) -> DataFrame:
    """Records carrying both tags, per unordered pair of distinct tags.

    Pairs are formed inside each record from its distinct tags (a tweet
    holds a handful), never across records; ``tag_a < tag_b`` in byte order.
    """
    tags = F.array_sort(F.array_distinct(F.transform(
        F.col("hashtags"), lambda t: F.coalesce(t, F.lit("null")))))
    per_record = with_user(recs).select(tags.alias("tags")).filter(F.size("tags") >= 2)
    pairs = per_record.select(F.explode(F.expr(
        "flatten(transform(sequence(1, size(tags) - 1), i -> "
        "transform(slice(tags, i + 1, size(tags) - i), b -> named_struct('tag_a', tags[i - 1], 'tag_b', b))))"
    )).alias("pair"))
    return _count(pairs.select("pair.tag_a", "pair.tag_b"), "tag_a", "tag_b")


def hashtag_case_variants(recs: DataFrame) -> DataFrame:
    """Hashtags written in several case forms, one row per spelling.

    ``folded`` is the full Unicode lower-case form; groups with a single
    spelling are dropped. Works on the per-tag totals, one row per tag.
    """
    totals = hashtag_counts(recs).withColumn("folded", F.lower("hashtag"))
    spellings = (totals.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
                 .filter(F.col("spellings") >= 2))
    return totals.join(spellings, "folded", "left_semi").select("folded", "hashtag", "n")


def arrival_delay_counts(recs: DataFrame) -> DataFrame:
    """Records by whole hours between creation hour and arrival hour.

    The arrival hour comes from the archive file name; negative delays are
    kept.
    """
    arrived = archive_hour("archive")
    created = utc_hour(tweet_time("created_at"))
    delay = F.floor((F.unix_seconds(arrived) - F.unix_seconds(created)) / 3600).cast("bigint")
    rows = recs.select(delay.alias("delay_hours")).filter(F.col("delay_hours").isNotNull())
    return _count(rows, "delay_hours")


def daily_counts(recs: DataFrame) -> DataFrame:
    """``(kind, day, key, n)``: hashtags, countries and languages by UTC day of arrival, in one pass.

    Each kind follows the rules of its own count; ``day`` is null where the
    archive's name tells no hour.
    """
    def keys(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), key_text(v).alias("key")))

    none = F.array().cast("array<string>")
    found = F.concat(
        keys("hashtags", F.when(F.col("has_user"), F.coalesce("hashtags", none)).otherwise(none)),
        keys("countries", F.when(F.col("has_place"), F.array("country")).otherwise(none)),
        keys("languages", F.when(F.col("has_lang"), F.array("lang")).otherwise(none)))
    return _count(recs.select(utc_day(archive_hour("archive")).alias("day"), F.inline(found)), "kind", "day", "key")


def user_hashtag_profile(recs: DataFrame, screen_name: str) -> DataFrame:
    """One author's record count, distinct tags and most used tag, in one row.

    ``top_hashtag`` is the tag with the highest count, ties broken by the
    byte-wise least tag, NULL when the author has no tags. No row when the
    author has no record.
    """
    mine = by_user(recs, screen_name)
    tweets = _count(mine.select("screen_name"), "screen_name").withColumnRenamed("n", "tweets")
    per_tag = _count(hashtag_occurrences(mine).select("screen_name", "hashtag"),
                     "screen_name", "hashtag")
    summary = per_tag.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("tags"),
        F.min_by("hashtag", F.struct(-F.col("n"), F.col("hashtag"))).alias("top_hashtag"))
    return (tweets.join(summary, "screen_name", "left")
            .select("screen_name", "tweets",
                    F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"), "top_hashtag"))


def merge_counts(*tables: DataFrame, key: str | list[str] = "key") -> DataFrame:
    """Sum partial count tables ``(key..., n)`` per key, e.g. one per day."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    keys = [key] if isinstance(key, str) else list(key)
    union = tables[0].select(*keys, "n")
    for table in tables[1:]:
        union = union.unionByName(table.select(*keys, "n"))
    return union.groupBy(*keys).agg(F.sum("n").alias("n"))
