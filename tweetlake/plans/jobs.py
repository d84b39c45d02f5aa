"""Archive jobs that read an archive and write result files.

Each job takes an input path (text ``.jsonl`` files, or a Parquet table of
lines), an output path that must not exist yet, and its parameter. They are
also commands: ``python -m tweetlake <job> <input> <output> [parameter]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tweetlake.functions.columns import tweet_time, utc_day
from tweetlake.operators import counts as C
from tweetlake.operators import ingest
from tweetlake.operators.archives import clean_records
from tweetlake.operators.ranking import top_count_levels, top_k
from tweetlake.operators.records import records
from tweetlake.schema import TWEET_TABLE_SCHEMA
from tweetlake.sources.counts import split_count_line, write_counts, write_keys
from tweetlake.sources.lines import read_archive
from tweetlake.sources.parse import parse_archive
from tweetlake.sources.tables import read_tweet_table

DEFAULT_USER = "flux_infos_24"
DEFAULT_TAG = "neloow"


def _records(spark: SparkSession, archive: str, leaves: tuple[str, ...] = ()) -> DataFrame:
    # Count jobs never read line numbers, so none are derived, and the parser
    # builds only the text fields a job reads.
    lines = read_archive(spark, archive, line_numbers=False)
    return records(parse_archive(lines, leaves=leaves))


def country_counts_job(spark: SparkSession, archive: str, out: str) -> None:
    """Records per place country, written as a sorted count file."""
    write_counts(C.country_counts(_records(spark, archive)), out, "country")


def language_counts_job(spark: SparkSession, archive: str, out: str) -> None:
    """Records per language, written as a sorted count file."""
    write_counts(C.language_counts(_records(spark, archive, leaves=("lang",))), out, "lang")


def user_tweet_count_job(spark: SparkSession, archive: str, out: str,
                         screen_name: str = DEFAULT_USER) -> None:
    """Records by one screen name, written as a count file (no line if none)."""
    write_counts(C.user_tweet_count(_records(spark, archive), screen_name), out, "screen_name")


def user_hashtag_counts_job(spark: SparkSession, archive: str, out: str,
                            screen_name: str = DEFAULT_USER) -> None:
    """Hashtags of one screen name with counts, written sorted."""
    write_counts(C.user_hashtags(_records(spark, archive), screen_name), out, "hashtag")


def hashtag_counts_job(spark: SparkSession, archive: str, out: str) -> None:
    """Every hashtag with its total, written sorted."""
    write_counts(C.hashtag_counts(_records(spark, archive)), out, "hashtag")


def hashtag_frequency_job(spark: SparkSession, archive: str, out: str,
                          hashtag: str = DEFAULT_TAG) -> None:
    """Occurrences of one hashtag, written as a count file (no line if none)."""
    write_counts(C.hashtag_frequency(_records(spark, archive), hashtag), out, "hashtag")


def hashtag_users_job(spark: SparkSession, archive: str, out: str,
                      hashtag: str = DEFAULT_TAG) -> None:
    """Distinct authors of one hashtag, one name per line, sorted."""
    write_keys(C.hashtag_users(_records(spark, archive), hashtag), out, "screen_name")


def top_hashtags_job(spark: SparkSession, archive: str, out: str, k: int = 10) -> DataFrame:
    """The k most used hashtags; written by n descending, then hashtag."""
    best = top_k(C.hashtag_counts(_records(spark, archive)), "hashtag", k)
    write_counts(best, out, "hashtag", order=[F.col("n").desc(), F.col("hashtag").asc()])
    return best


def top_count_levels_job(spark: SparkSession, archive: str, out: str, k: int = 10) -> DataFrame:
    """The k highest distinct hashtag totals, one tag each; written by n ascending."""
    best = top_count_levels(C.hashtag_counts(_records(spark, archive)), "hashtag", k)
    write_counts(best, out, "hashtag", order=[F.col("n").asc()])
    return best


def top_hashtags_from_table_job(spark: SparkSession, table: str, out: str,
                                k: int = 10) -> DataFrame:
    """The k most used hashtags of a stored typed tweet table, written."""
    tags = (read_tweet_table(spark, table).select(F.explode("hashtags").alias("hashtag"))
            .filter(F.col("hashtag").isNotNull()))
    best = top_k(tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")), "hashtag", k)
    write_counts(best, out, "hashtag", order=[F.col("n").desc(), F.col("hashtag").asc()])
    return best


def normalize_archive_job(spark: SparkSession, archive: str, out: str) -> dict[str, int]:
    """Typed tweet table, rejected lines and counts per class, in one pass.

    Every line is parsed once and written once into ``<out>/lines``,
    partitioned by ``class``: ``class=tweet`` is the typed tweet table and
    the other classes hold rejected lines with their text and reason. The
    counts per class are observed during that same write and saved to
    ``<out>/stats``. Returns them.
    """
    classified = ingest.classify_lines(parse_archive(read_archive(spark, archive)))
    klass = F.coalesce(F.col("reason"), F.lit("tweet"))
    rows = classified.select(
        "archive", "line_no",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason", "tweet_id", "created_at", "text", "user_id", "retweet_count",
        "hashtags", "lang", "country", klass.alias("class"))
    stats = Observation("ingest_stats")
    observed = rows.observe(
        stats,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("class") == "tweet").alias("tweets"),
        F.count_if(F.col("class") == "delete").alias("deletes"),
        F.count_if(F.col("class") == "corrupt").alias("corrupt"),
        F.count_if(F.col("class") == "incomplete").alias("incomplete"))
    observed.write.mode("errorifexists").partitionBy("class").parquet(f"{out}/lines")
    result = {k: int(v) for k, v in stats.get.items()}
    spark.createDataFrame([result], "lines long, tweets long, deletes long, corrupt long, incomplete long") \
        .coalesce(1).write.mode("errorifexists").json(f"{out}/stats")
    return result


def normalized_tweets(spark: SparkSession, out: str) -> DataFrame:
    """The typed tweet table written by :func:`normalize_archive_job`.

    Empty when the archive had no complete tweet.
    """
    schema = StructType([*TWEET_TABLE_SCHEMA, StructField("class", StringType())])
    return (spark.read.schema(schema).parquet(f"{out}/lines").filter(F.col("class") == "tweet")
            .select(*TWEET_TABLE_SCHEMA.fieldNames()))


def normalized_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines written by :func:`normalize_archive_job`, with reasons."""
    lines = spark.read.parquet(f"{out}/lines")
    return (lines.filter(F.col("class") != "tweet")
            .select("archive", "line_no", "value", "reason"))


def normalized_stats(spark: SparkSession, out: str) -> DataFrame:
    """The line counts per class saved by :func:`normalize_archive_job`."""
    return spark.read.schema(
        "lines long, tweets long, deletes long, corrupt long, incomplete long").json(f"{out}/stats")


def archive_by_day_job(spark: SparkSession, archive: str, out: str) -> None:
    """The archive filed anew by UTC day of creation, as text files.

    Every line is parsed once and written once, without carriage returns at
    its end: below ``<out>/kind=lines`` in one folder per day, with one more
    for notices and records without a readable day, and corrupt lines below
    ``<out>/kind=corrupt``. Any count job can then read single days.
    """
    parsed = parse_archive(read_archive(spark, archive, line_numbers=False), leaves=("created_at",))
    day = F.when(~F.col("is_delete"), utc_day(tweet_time("created_at")))
    filed = parsed.select(F.when(F.col("is_corrupt"), "corrupt").otherwise("lines").alias("kind"), day.alias("day"),
                          F.regexp_replace("value", r"\r+\z", "").alias("value"))
    filed.write.mode("errorifexists").partitionBy("kind", "day").text(out)


def lines_by_day(spark: SparkSession, out: str) -> DataFrame:
    """``(day, value)``: the sound lines written by :func:`archive_by_day_job`."""
    schema = "value string, kind string, day date"
    return (spark.read.schema(schema).option("lineSep", "\n").text(out).filter(F.col("kind") == "lines").select("day", "value"))


def daily_count_files_job(spark: SparkSession, archive: str, out: str) -> None:
    """Hashtags, countries and languages counted per day of arrival, in one reading of the archive.

    Writes one sorted ``key<TAB>count`` file per kind and day, in the folder
    ``<out>/kind=<kind>/day=<day>``, so that totals for any period are sums of
    small files. Lines of files without an arrival hour in their name have a
    folder of their own.
    """
    counts = C.daily_counts(_records(spark, archive, leaves=("lang",)))
    lines = (counts.repartition("kind", "day").sortWithinPartitions("kind", "day", "key")
             .select("kind", "day", F.concat("key", F.lit("\t"), F.col("n").cast("string")).alias("value")))
    lines.write.mode("errorifexists").partitionBy("kind", "day").text(out)


def daily_count_files(spark: SparkSession, out: str) -> DataFrame:
    """``(kind, day, key, n)`` from the files of :func:`daily_count_files_job`."""
    key, n = split_count_line(F.col("value"))
    return (spark.read.schema("value string, kind string, day date").option("lineSep", "\n").text(out)
            .select("kind", "day", key.alias("key"), n.alias("n")))


def clean_archives_job(spark: SparkSession, archive: str, out: str, other: str | None = None) -> DataFrame:
    """One archive from one or two: each tweet once, and no deleted tweet or retweet of one.

    Writes the records as text below ``<out>/kind=records``, in one file per
    archive name, and the delete notices below ``<out>/kind=notices``, to be
    applied to later archives. Returns the records with their line numbers.
    """
    parsed = [parse_archive(read_archive(spark, path), extras=("delete", "retweeted_status"), leaves=("id",))
              for path in (archive, other) if path is not None]
    kept = clean_records(parsed)
    filed = kept.withColumn("kind", F.lit("records"))
    for lines in parsed:
        filed = filed.unionByName(lines.filter("is_delete").select("archive", "line_no", "value", F.lit("notices").alias("kind")))
    (filed.repartition("kind", "archive").sortWithinPartitions("kind", "archive", "line_no").select("kind", "archive", "value")
     .write.mode("errorifexists").partitionBy("kind", "archive").text(out))
    return kept


JOBS = {
    "country_counts": country_counts_job,
    "language_counts": language_counts_job,
    "user_tweet_count": user_tweet_count_job,
    "user_hashtag_counts": user_hashtag_counts_job,
    "hashtag_counts": hashtag_counts_job,
    "hashtag_frequency": hashtag_frequency_job,
    "hashtag_users": hashtag_users_job,
    "top_hashtags": top_hashtags_job,
    "top_count_levels": top_count_levels_job,
    "top_hashtags_from_table": top_hashtags_from_table_job,
    "normalize_archive": normalize_archive_job,
    "archive_by_day": archive_by_day_job,
    "daily_count_files": daily_count_files_job,
    "clean_archives": clean_archives_job,
}


def incremental_ingest(spark: SparkSession, archive: str, out: str,
                       files_per_run: int = 64, max_runs: int | None = None) -> int:
    """Ingest an archive file by file into the typed tweet table at ``out``.

    Files are the distinct ``archive`` values, taken in name order. Each run
    normalises the next ``files_per_run`` unfinished files and commits, as
    one unit, their tweets (table ``tweets``), rejected lines with reasons
    (``quarantine``), line counts per file and class (``file_stats``) and
    the names of the files done (``files``). A stop at any point loses at
    most the uncommitted run, which the next call redoes from the first
    unfinished file; committed files are never ingested again. Only the names
    of one run's files reach the driver. Returns the number of files ingested
    by this call.
    """
    from tweetlake.streaming.publish import EpochTables

    tables = EpochTables(out)
    lines = read_archive(spark, archive)
    names = lines.select("archive").distinct()
    committed = tables.committed(spark)
    epoch = (max(committed) + 1) if committed else 0
    ingested = runs = 0
    while max_runs is None or runs < max_runs:
        done = tables.read(spark, "files", "archive string")
        pending = names if done is None else names.join(done, "archive", "left_anti")
        batch = [r[0] for r in pending.orderBy("archive").limit(files_per_run).collect()]
        if not batch:
            break
        chosen = lines.filter(F.col("archive").isin(batch))
        classified = ingest.classify_lines(parse_archive(chosen)).persist()
        try:
            reason = F.col("reason")
            tables.write(epoch, {
                "tweets": ingest.tweet_rows(classified),
                "quarantine": classified.filter(reason.isNotNull())
                .select("archive", "line_no", "value", "reason"),
                "file_stats": classified.groupBy("archive").agg(
                    F.count(F.lit(1)).alias("lines"),
                    F.count_if(reason.isNull()).alias("tweets"),
                    F.count_if(reason == "delete").alias("deletes"),
                    F.count_if(reason == "corrupt").alias("corrupt"),
                    F.count_if(reason == "incomplete").alias("incomplete")),
                "files": spark.createDataFrame([(name,) for name in batch], "archive string"),
            })
        finally:
            classified.unpersist()
        epoch += 1
        runs += 1
        ingested += len(batch)
    return ingested


def ingested_tweets(spark: SparkSession, out: str) -> DataFrame:
    """The typed tweets committed so far by :func:`incremental_ingest`."""
    from tweetlake.schema import TWEET_TABLE_SCHEMA
    from tweetlake.streaming.publish import EpochTables

    df = EpochTables(out).read(spark, "tweets", TWEET_TABLE_SCHEMA)
    return df if df is not None else spark.createDataFrame([], TWEET_TABLE_SCHEMA)


def merge_archive_into_table(spark: SparkSession, archive: str, table: str,
                             base: str | None = None) -> str:
    """Merge the archive's complete tweets into the versioned tweet table.

    The table's current version (or, for a table with no version yet, the
    typed tweets at ``base``) is merged with the archive's complete records,
    one current row per tweet id (see ``operators.tables.upsert_tweets``),
    and written as the table's next version, whose path is returned. Merging
    the same archive again yields the same rows.
    """
    from tweetlake.operators.tables import upsert_tweets
    from tweetlake.sources.tables import current_version_path, write_new_version

    current = current_version_path(spark, table)
    if current is None and base is None:
        raise FileNotFoundError(f"{table} has no version and no base table was given")
    stored = read_tweet_table(spark, current or base)
    incoming = ingest.normalize_tweets(parse_archive(read_archive(spark, archive)))
    return write_new_version(upsert_tweets(stored, incoming), table)


JOBS["merge_archive"] = merge_archive_into_table
JOBS["ingest_files"] = incremental_ingest
