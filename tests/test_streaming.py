"""Streams stopped and restarted over landed files end where the batch job ends."""

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data
from tweetlake.operators import counts as C
from tweetlake.operators import ingest
from tweetlake.plans.inputs import archive_lines
from tweetlake.sources.parse import parse_archive
from tweetlake.operators.records import records
from tweetlake.streaming import jobs as J
from tweetlake.streaming.sources import archive_stream

DATASET = "odd"


def _land(spark, lines, landing, archives, start=0):
    """Write some archive files' lines into the landing folder, one folder per write."""
    for i, group in enumerate(archives, start):
        (lines.filter(F.col("archive").isin(group)).coalesce(1)
         .write.mode("errorifexists").parquet(f"{landing}/batch-{i:03d}"))


def _groups(lines, parts):
    names = [r[0] for r in lines.select("archive").distinct().orderBy("archive").collect()]
    size = -(-len(names) // parts)
    return [names[i:i + size] for i in range(0, len(names), size)]


def test_counts_survive_restart(spark, scratch):
    lines = archive_lines(spark, data(DATASET))
    groups = _groups(lines, 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, lines, landing, groups[:2])
    query = J.start_running_counts(archive_stream(spark, f"{landing}/*", max_files_per_trigger=1),
                                   "hashtag", out, ck, available_now=True)
    query.awaitTermination()
    _land(spark, lines, landing, groups[2:], start=2)
    query = J.start_running_counts(archive_stream(spark, f"{landing}/*", max_files_per_trigger=1),
                                   "hashtag", out, ck, available_now=True)
    query.awaitTermination()
    want = C.hashtag_counts(records(parse_archive(lines)))
    assert spark_rows(J.latest_table(spark, out, "totals")) == spark_rows(want)


def test_normalize_stream_appends_once(spark, scratch):
    lines = archive_lines(spark, data(DATASET))
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, lines, landing, _groups(lines, 3))
    for _ in range(2):
        q = J.start_normalize(archive_stream(spark, f"{landing}/*", max_files_per_trigger=1), out, ck,
                              available_now=True)
        q.awaitTermination()
    want = ingest.normalize_tweets(parse_archive(lines))
    assert spark_rows(J.normalized_tweets(spark, out)) == spark_rows(want)
    from tweetlake.streaming.publish import EpochTables

    stats = EpochTables(out).read(spark, "batch_stats")
    total = stats.agg(F.sum("lines"), F.sum("tweets")).first()
    assert total[0] == lines.count() and total[1] == want.count()


def test_replayed_epoch_is_not_published_twice(spark, scratch):
    from tweetlake.streaming.publish import EpochTables

    tables = EpochTables(f"{scratch}/t")
    df = spark.createDataFrame([(1,)], "x int")
    tables.write(0, {"rows": df})
    tables.write(0, {"rows": df})
    tables.write(1, {"rows": df})
    assert tables.read(spark, "rows").count() == 2


def test_trend_scores_use_previous_hours(spark):
    import datetime as dt

    h = dt.datetime(2020, 3, 2, 10)
    history = spark.createDataFrame(
        [(h - dt.timedelta(hours=i), "calm", 4) for i in range(1, 25)]
        + [(h - dt.timedelta(hours=1), "rising", 1)], "hour timestamp, hashtag string, n bigint")
    closed = spark.createDataFrame([(h, "calm", 5), (h, "rising", 30)],
                                   "hour timestamp, hashtag string, n bigint")
    got = {r.hashtag: r for r in J.score_trends(closed, history).collect()}
    assert got["calm"].baseline == 4.0 and not got["calm"].trending
    assert abs(got["rising"].baseline - 1 / 24) < 1e-12 and got["rising"].trending


def test_incremental_ingest_restarts(spark, scratch):
    from tweetlake.plans import jobs

    archive = f"{data(DATASET)}/tweet_lines.parquet"
    out = f"{scratch}/ingest"
    assert jobs.incremental_ingest(spark, archive, out, files_per_run=500, max_runs=1) == 500
    while jobs.incremental_ingest(spark, archive, out, files_per_run=500, max_runs=1):
        pass
    lines = archive_lines(spark, data(DATASET))
    want = ingest.normalize_tweets(parse_archive(lines))
    assert spark_rows(jobs.ingested_tweets(spark, out)) == spark_rows(want)


def test_text_files_stream_like_the_batch_job(spark, scratch):
    from tests.fixtures import DIRTY, lines_df

    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    import os

    os.makedirs(landing)
    for i, chunk in enumerate([DIRTY[:5], DIRTY[5:10], DIRTY[10:]]):
        with open(f"{landing}/c000-{i}.jsonl", "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    query = J.start_running_counts(archive_stream(spark, landing, fmt="text", max_files_per_trigger=1),
                                   "language", out, ck, available_now=True)
    query.awaitTermination()
    want = C.language_counts(records(parse_archive(lines_df(spark, DIRTY))))
    assert spark_rows(J.latest_table(spark, out, "totals")) == spark_rows(want)


def _tweet(tag, created):
    # A made-up tweet line with one tag.
    return ('{"id":1,"created_at":"%s","text":"t","retweet_count":0,"lang":"en",'
            '"user":{"id":1,"screen_name":"u"},"entities":{"hashtags":[{"text":"%s"}]}}' % (created, tag))


def test_hourly_counts_drop_rows_later_than_the_allowance(spark, scratch):
    from tests.fixtures import lines_df

    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    first = [_tweet("a", "Mon Mar 02 10:15:00 +0000 2020"), _tweet("a", "Mon Mar 02 11:30:00 +0000 2020"),
             _tweet("b", "Mon Mar 02 14:05:00 +0000 2020")]
    # Arrives after the watermark (14:05 - 2h) passed 11:00: the 10:00 row is
    # dropped, the 12:00 row is still counted.
    second = [_tweet("a", "Mon Mar 02 10:45:00 +0000 2020"), _tweet("c", "Mon Mar 02 12:10:00 +0000 2020"),
              _tweet("d", "Mon Mar 02 18:00:00 +0000 2020")]
    for i, batch in enumerate([first, second]):
        lines_df(spark, batch, archive=f"c000/2020-03-02T{14 + i}.jsonl").coalesce(1) \
            .write.parquet(f"{landing}/batch-{i}")
        query = J.start_hourly_hashtag_counts(archive_stream(spark, f"{landing}/*"), out, ck,
                                              lateness="2 hours", available_now=True)
        query.awaitTermination()
    got = {(r.hour.hour, r.hashtag): r.n for r in spark.read.parquet(out).collect()}
    assert got[(10, "a")] == 1
    assert got[(11, "a")] == 1
    assert got[(12, "c")] == 1
    assert (14, "b") in got and (18, "d") not in got
