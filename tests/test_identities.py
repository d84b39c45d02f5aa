"""Laws that tie the queries together, checked on the odd tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data
from tweetlake.operators import counts as C
from tweetlake.operators import ingest
from tweetlake.plans.inputs import archive_records, parsed_archive

DATASET = "odd"


@pytest.fixture(scope="module")
def recs(spark):
    return archive_records(spark, data(DATASET))


def test_one_tag_equals_its_row_in_the_totals(recs):
    totals = {r.hashtag: r.n for r in C.hashtag_counts(recs).collect()}
    for tag in ("neloow", "NELOOW", "no such tag"):
        got = [r.n for r in C.hashtag_frequency(recs, tag).collect()]
        assert got == ([totals[tag]] if tag in totals else [])


def test_user_tags_sum_to_the_totals(recs):
    summed = C.user_hashtag_counts(recs).groupBy("hashtag").agg(F.sum("n").alias("n"))
    assert spark_rows(summed) == spark_rows(C.hashtag_counts(recs))


def test_users_of_a_tag(recs):
    users = {r.hashtag: r.users for r in C.hashtag_user_counts(recs).collect()}
    assert C.hashtag_users(recs, "neloow").count() == users["neloow"]


def test_author_row_equals_the_single_author_count(recs):
    all_authors = {r.screen_name: r.n for r in C.user_tweet_counts(recs).collect()}
    one = C.user_tweet_count(recs, "flux_infos_24").collect()
    assert [r.n for r in one] == [all_authors["flux_infos_24"]]


def test_classes_sum_to_lines(spark):
    parsed = parsed_archive(spark, data(DATASET))
    stats = ingest.ingest_stats(parsed).first()
    assert stats.tweets + stats.deletes + stats.corrupt + stats.incomplete == stats.lines
    per_file = ingest.archive_quality_report(parsed).agg(*[F.sum(c) for c in stats.asDict()]).first()
    assert tuple(per_file) == tuple(stats)
    assert ingest.rejected_lines(parsed).count() + stats.tweets == stats.lines


def test_country_language_pairs_stay_under_country_totals(recs):
    countries = {r.country: r.n for r in C.country_counts(recs).collect()}
    for row in C.country_language_counts(recs).groupBy("country").agg(F.sum("n").alias("n")).collect():
        assert row.n <= countries[row.country]


def test_merge_into_table_is_idempotent(spark, scratch):
    from tweetlake.plans import jobs
    from tweetlake.sources.tables import list_versions, read_tweet_table

    archive = f"{data(DATASET)}/tweet_lines.parquet"
    table = f"{scratch}/tweets"
    first = jobs.merge_archive_into_table(spark, archive, table, base=f"{data(DATASET)}/flat_tweets.parquet")
    second = jobs.merge_archive_into_table(spark, archive, table)
    assert list_versions(spark, table) == [1, 2]
    rows1, rows2 = spark_rows(read_tweet_table(spark, first)), spark_rows(read_tweet_table(spark, second))
    assert rows1 == rows2
    assert max(rows1.values()) == 1


def test_normalize_job_outputs_cover_every_line(spark, scratch):
    from tweetlake.plans import jobs
    from tweetlake.sources.tables import read_tweet_table

    archive = f"{data(DATASET)}/tweet_lines.parquet"
    out = f"{scratch}/normalized"
    stats = jobs.normalize_archive_job(spark, archive, out)
    parsed = parsed_archive(spark, data(DATASET))
    assert stats == ingest.ingest_stats(parsed).first().asDict()
    assert jobs.normalized_stats(spark, out).first().asDict() == stats
    tweets = jobs.normalized_tweets(spark, out)
    assert spark_rows(tweets) == spark_rows(ingest.normalize_tweets(parsed))
    assert spark_rows(jobs.normalized_rejects(spark, out)) == spark_rows(ingest.rejected_lines(parsed))


def test_null_tag_parameter_matches_its_total(spark):
    from tests.fixtures import lines_df
    from tweetlake.operators.records import records
    from tweetlake.sources.parse import parse_archive

    # Made-up records: a null tag element and a null tag text.
    lines = ['{"user":{"screen_name":"a"},"entities":{"hashtags":[null,{"text":null},{"text":"x"}]}}',
             '{"user":{"screen_name":"b"},"entities":{"hashtags":[{"text":"null"}]}}']
    recs = records(parse_archive(lines_df(spark, lines)))
    totals = {r.hashtag: r.n for r in C.hashtag_counts(recs).collect()}
    assert totals == {"null": 3, "x": 1}
    assert [r.n for r in C.hashtag_frequency(recs, "null").collect()] == [3]
    assert sorted(r.screen_name for r in C.hashtag_users(recs, "null").collect()) == ["a", "b"]
