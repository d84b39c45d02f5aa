"""Named queries over a dataset folder.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
``tweet_lines``, ``flat_tweets`` and ``saved_counts`` (see
:mod:`tweetlake.plans.inputs`), and returns a DataFrame. Jobs that write
files write them below the session's shared folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.operators import activity as A
from tweetlake.operators import archives as AR
from tweetlake.operators import copies as CP
from tweetlake.operators import counts as C
from tweetlake.operators import ingest
from tweetlake.operators import learn as L
from tweetlake.operators import networks as NW
from tweetlake.operators import tables as TB
from tweetlake.operators.ranking import top_k, top_k_per_group
from tweetlake.operators.records import hashtag_occurrences as _occurrences
from tweetlake.plans import jobs
from tweetlake.plans.inputs import (
    ARCHIVE,
    STORED,
    TALK,
    archive_lines,
    archive_records,
    parsed_archive,
    parsed_talk,
    saved_count_lines,
    stored_tweets,
    table_path,
)
from tweetlake.session import fresh_dir
from tweetlake.sources.counts import read_counts, read_keys, write_counts
from tweetlake.sources.parse import parsed_records as _parsed_records
from tweetlake.sources.tables import read_tweet_table, write_new_version

USER = jobs.DEFAULT_USER
TAG = jobs.DEFAULT_TAG
K = 10


# Parsing and normalising -------------------------------------------------

def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line once, typed and flagged."""
    return _parsed_records(archive_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the normaliser does not accept, with reason."""
    return ingest.rejected_lines(parsed_archive(spark, data_dir))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class: all, tweets, deletes, corrupt, incomplete."""
    return ingest.ingest_stats(parsed_archive(spark, data_dir))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class for each archive file."""
    return ingest.archive_quality_report(parsed_archive(spark, data_dir))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence with its line, tweet id and author."""
    return _occurrences(archive_records(spark, data_dir))


def normalize_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tweet table from the archive (rejects and counts written beside it)."""
    out = fresh_dir(spark, "normalize_archive")
    jobs.normalize_archive_job(spark, table_path(data_dir, ARCHIVE), out)
    return jobs.normalized_tweets(spark, out)


def duplicate_tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids carried by two or more complete records."""
    return ingest.duplicate_tweet_ids(parsed_archive(spark, data_dir))


def distinct_tweet_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag totals with each tweet id counted once."""
    return ingest.distinct_tweet_hashtag_counts(parsed_archive(spark, data_dir))


# The archive jobs: count, write the result file, read it back ------------

def _count_job(spark: SparkSession, data_dir: str, job, key: str, *args) -> DataFrame:
    out = fresh_dir(spark, job.__name__)
    job(spark, table_path(data_dir, ARCHIVE), out, *args)
    return read_counts(spark, out, key=key)


def country_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per place country, via the sorted count file."""
    return _count_job(spark, data_dir, jobs.country_counts_job, "country")


def language_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per language, via the sorted count file."""
    return _count_job(spark, data_dir, jobs.language_counts_job, "lang")


def user_tweet_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by flux_infos_24, via the result file."""
    return _count_job(spark, data_dir, jobs.user_tweet_count_job, "screen_name", USER)


def user_hashtag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of flux_infos_24 with counts, via the sorted count file."""
    return _count_job(spark, data_dir, jobs.user_hashtag_counts_job, "hashtag", USER)


def hashtag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag with its total, via the sorted count file."""
    return _count_job(spark, data_dir, jobs.hashtag_counts_job, "hashtag")


def hashtag_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of neloow, via the result file."""
    return _count_job(spark, data_dir, jobs.hashtag_frequency_job, "hashtag", TAG)


def hashtag_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors of neloow, via the key file."""
    out = fresh_dir(spark, "hashtag_users")
    jobs.hashtag_users_job(spark, table_path(data_dir, ARCHIVE), out, TAG)
    return read_keys(spark, out, key="screen_name")


def top_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags, via the written file."""
    return _count_job(spark, data_dir, jobs.top_hashtags_job, "hashtag", K)


def top_hashtags_from_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of the stored typed table."""
    out = fresh_dir(spark, "top_hashtags_from_table")
    jobs.top_hashtags_from_table_job(spark, table_path(data_dir, STORED), out, K)
    return read_counts(spark, out, key="hashtag")


def top_count_levels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest distinct hashtag totals, one tag each, ascending."""
    return _count_job(spark, data_dir, jobs.top_count_levels_job, "hashtag", K)


def count_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag totals written as one sorted count file and read back."""
    out = fresh_dir(spark, "count_file_roundtrip")
    write_counts(C.hashtag_counts(archive_records(spark, data_dir)), out, "hashtag")
    return read_counts(spark, out, key="hashtag")


# Counts over the whole archive ------------------------------------------

def country_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.country_language_counts(archive_records(spark, data_dir, leaves=("lang",)))


def daily_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_hashtag_counts(archive_records(spark, data_dir, leaves=("created_at",)))


def hourly_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hourly_language_counts(archive_records(spark, data_dir, leaves=("created_at", "lang")))


def daily_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_tweet_counts(archive_records(spark, data_dir, leaves=("created_at",)))


def hashtag_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_counts_by_country(archive_records(spark, data_dir, leaves=()))


def hashtag_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_counts_by_language(archive_records(spark, data_dir, leaves=("lang",)))


def user_tweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_tweet_counts(archive_records(spark, data_dir, leaves=()))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(C.user_tweet_counts(archive_records(spark, data_dir, leaves=())), "screen_name", K)


def user_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_hashtag_counts(archive_records(spark, data_dir, leaves=()))


def hashtag_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_user_counts(archive_records(spark, data_dir, leaves=()))


def top_hashtags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = C.hashtag_counts_by_country(archive_records(spark, data_dir, leaves=()))
    return top_k_per_group(counts, "country", "hashtag", 3)


def top_hashtags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = C.daily_hashtag_counts(archive_records(spark, data_dir, leaves=("created_at",)))
    return top_k_per_group(counts, "day", "hashtag", 5)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_pairs(archive_records(spark, data_dir, leaves=()))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_first_seen(archive_records(spark, data_dir, leaves=("created_at",)))


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hashtag_case_variants(archive_records(spark, data_dir, leaves=()))


def arrival_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.arrival_delay_counts(archive_records(spark, data_dir, leaves=("created_at",)))


def user_hashtag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.user_hashtag_profile(archive_records(spark, data_dir, leaves=()), USER)


# Saved count files -------------------------------------------------------


# The stored tweet table ------------------------------------------------

def stored_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per language and per country, in one scan."""
    stored = stored_tweets(spark, data_dir)
    both = stored.select(F.explode(F.array(
        F.struct(F.lit("lang").alias("dimension"), F.col("lang").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
    )).alias("d")).select("d.*")
    return both.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def stored_tweets_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per tweet id, written as a new table version."""
    table = fresh_dir(spark, "stored_tweets_current")
    path = write_new_version(TB.current_tweets(stored_tweets(spark, data_dir)), table)
    return read_tweet_table(spark, path)


def upsert_flat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with the archive's complete tweets merged in.

    The merge writes the next version of a versioned tweet table whose
    first version is the stored table.
    """
    table = fresh_dir(spark, "upsert_flat_archive")
    path = jobs.merge_archive_into_table(spark, table_path(data_dir, ARCHIVE), table,
                                         base=table_path(data_dir, STORED))
    return read_tweet_table(spark, path)


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and archived tweets minus every tweet a notice deletes."""
    parsed = parsed_archive(spark, data_dir, extras=("delete",))
    tweets = stored_tweets(spark, data_dir).unionByName(ingest.normalize_tweets(parsed))
    kept = TB.apply_deletes(tweets, TB.deleted_ids(parsed))
    table = fresh_dir(spark, "apply_delete_notices")
    return read_tweet_table(spark, write_new_version(kept, table))


def stored_tweets_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with its authors' latest names, written as a new version."""
    named = A.with_screen_names(stored_tweets(spark, data_dir), parsed_archive(spark, data_dir))
    table = fresh_dir(spark, "stored_tweets_with_authors")
    return spark.read.parquet(write_new_version(named, table, further=("screen_name",)))


def hashtag_totals_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time hashtag totals of the stored table and the new archive."""
    first = ingest.first_complete_records(parsed_archive(spark, data_dir), ("hashtags",))
    return TB.hashtag_totals_all_sources(stored_tweets(spark, data_dir), first)


# Activity ----------------------------------------------------------------

def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how intensely each account posts."""
    return A.author_sessions(archive_records(spark, data_dir, leaves=("created_at",)))


def retweet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each retweeted tweet of the second archive spread."""
    return A.retweet_reach(parsed_talk(spark, data_dir, extras=("retweeted_status",)))


# Approximate answers --------------------------------------------------


# Graphs -----------------------------------------------------------------

def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.hashtag_components(archive_records(spark, data_dir))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.mention_components(archive_records(spark, data_dir, extras=("user_mentions",)))


def retweet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.retweet_pagerank(archive_records(spark, data_dir, extras=("retweeted_status",)))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = archive_records(spark, data_dir, extras=("user_mentions", "retweeted_status"))
    return NW.user_communities(recs)


def incremental_ingest_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive a quarter of its files per run, stopping after
    each run and restarting from the ledger, until every file is done."""
    out = fresh_dir(spark, "incremental_ingest")
    archive = table_path(data_dir, ARCHIVE)
    files = archive_lines(spark, data_dir).select("archive").distinct().count()
    per_run = max(1, -(-files // 4))
    while jobs.incremental_ingest(spark, archive, out, files_per_run=per_run, max_runs=1):
        pass
    return jobs.ingested_tweets(spark, out)


def archive_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sound archive line with its UTC day of creation, filed by day."""
    out = fresh_dir(spark, "archive_by_day")
    jobs.archive_by_day_job(spark, table_path(data_dir, ARCHIVE), out)
    return jobs.lines_by_day(spark, out)


def daily_count_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags, countries and languages per day of arrival, read back from their count files."""
    out = fresh_dir(spark, "daily_count_files")
    jobs.daily_count_files_job(spark, table_path(data_dir, ARCHIVE), out)
    return jobs.daily_count_files(spark, out)


def clean_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of both archives as one: each tweet once, without deleted tweets and their retweets."""
    return jobs.clean_archives_job(spark, table_path(data_dir, ARCHIVE), fresh_dir(spark, "clean_archives"), table_path(data_dir, TALK))


def archive_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the archive's JSON with its kinds of value and the lines that have it."""
    return AR.field_report(archive_lines(spark, data_dir))


def copied_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets of different accounts that carry nearly the same text, by group."""
    return CP.copied_text_groups(parsed_talk(spark, data_dir, extras=("retweeted_status",)))


# Learned models ---------------------------------------------------------

def _tweets_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete archive tweets and stored tweets, as (tweet_id, text, hashtags, lang)."""
    archived = ingest.normalize_tweets(parsed_archive(spark, data_dir))
    cols = ["tweet_id", "text", "hashtags", "lang"]
    return archived.select(*cols).unionByName(stored_tweets(spark, data_dir).select(*cols))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of archive records marked 'und' or without a lang.

    The model learns from every stored and archived tweet whose language is
    known.
    """
    model = L.train_language_model(L.known_language(_tweets_with_text(spark, data_dir)))
    recs = archive_records(spark, data_dir)
    unknown = recs.filter(F.col("text").isNotNull()
                          & (F.col("lang").isNull() | (F.col("lang") == "und")))
    return L.predict_language(model, unknown.select("archive", "line_no", "id", "lang", "text"),
                              ["archive", "line_no", "id", "lang"])


def hashtag_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best hashtags for each untagged tweet, by word-tag lift."""
    tweets = _tweets_with_text(spark, data_dir)
    tagged = tweets.filter(F.size(F.filter("hashtags", lambda t: t.isNotNull())) > 0)
    untagged = (tweets.filter(F.size("hashtags") == 0).select("tweet_id", "text")
                .dropDuplicates(["tweet_id", "text"]))
    return L.suggest_hashtags(untagged, L.tag_associations(tagged), "tweet_id", k=3)


def hashtag_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of tweets by words and hashtags, with each topic's leading tags."""
    return L.topic_clusters(_tweets_with_text(spark, data_dir))
