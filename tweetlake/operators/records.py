"""Filters and projections over parsed archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.columns import key_text


def records(parsed: DataFrame) -> DataFrame:
    """Drop corrupt lines and delete notices; what is left are records.

    Notices are skipped, not applied: the tweet a notice names still counts
    here (see ``operators.tables.apply_delete_notices`` for the other
    reading).
    """
    return parsed.filter(~F.col("is_corrupt") & ~F.col("is_delete"))


def with_user(recs: DataFrame) -> DataFrame:
    """Keep records whose ``user`` is a non-null object."""
    return recs.filter(F.col("has_user"))


def with_place(recs: DataFrame) -> DataFrame:
    """Keep records whose ``place`` is a non-null object."""
    return recs.filter(F.col("has_place"))


def with_lang(recs: DataFrame) -> DataFrame:
    """Keep records that have a top-level ``lang`` key, even a null one."""
    return recs.filter(F.col("has_lang"))


def by_user(recs: DataFrame, screen_name: str) -> DataFrame:
    """Records by one author: exact, case-sensitive match on the screen name."""
    return with_user(recs).filter(F.col("screen_name") == F.lit(screen_name))


def by_hashtag(recs: DataFrame, tag: str) -> DataFrame:
    """Records whose top-level hashtags include ``tag`` exactly.

    A null tag text is the tag 'null', as in the counts. Applied before any
    explode: Catalyst does not push a filter on exploded tags below the
    generator, so this keeps the explode to matching records.
    """
    if tag != "null":
        # A null element never equals another tag; array_contains stays in
        # generated code, unlike a lambda.
        return recs.filter(F.coalesce(F.array_contains("hashtags", F.lit(tag)), F.lit(False)))
    return recs.filter(F.coalesce(
        F.exists("hashtags", lambda t: F.coalesce(t, F.lit("null")) == F.lit("null")), F.lit(False)))


def tweet_fields(recs: DataFrame) -> DataFrame:
    """Project records to text columns ``(id, screen_name, lang, country)``."""
    ids = [F.col("id")] if "id" in recs.columns else [F.lit(None).cast("string").alias("id")]
    langs = [F.col("lang")] if "lang" in recs.columns else [F.lit(None).cast("string").alias("lang")]
    return recs.select(*ids, "screen_name", *langs, "country")


def hashtag_lists(recs: DataFrame) -> DataFrame:
    """Every record with ``hashtags``: its tag texts in order, repeats kept.

    A record without tags has an empty list.
    """
    return recs.withColumn("hashtags", F.coalesce("hashtags", F.array().cast("array<string>")))


def hashtag_occurrences(recs: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag occurrence of records with an author.

    Columns: ``archive, line_no, id, screen_name, hashtag`` plus any
    ``carry`` columns (``id`` only when the parse built it). A tag twice in
    a record gives two rows; a missing, null or empty list gives none. Null
    screen names and tag texts become the text 'null'.
    """
    ids = ["id"] if "id" in recs.columns else []
    return (with_user(recs)
            .select("archive", "line_no", *ids, key_text("screen_name").alias("screen_name"),
                    *carry, F.explode("hashtags").alias("hashtag"))
            .withColumn("hashtag", key_text("hashtag")))
