"""Count files: exact bytes, order, round trips and refusal of existing paths."""

import glob

import pytest

from tweetlake.sources.counts import read_counts, read_keys, write_counts, write_keys


def _text(path):
    parts = sorted(glob.glob(f"{path}/part-*"))
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        return fh.read()


def test_write_counts_bytes_and_roundtrip(spark, scratch):
    # Made-up keys: spaces, non-ASCII letters, the empty string and the word null.
    rows = [("United States", 3), ("", 1), ("null", 2), ("Zürich", 10), ("a", 2**40)]
    df = spark.createDataFrame(rows, "country string, n bigint")
    out = f"{scratch}/counts"
    write_counts(df, out, "country")
    assert _text(out) == ("\t1\nUnited States\t3\nZürich\t10\na\t1099511627776\nnull\t2\n").encode()
    back = read_counts(spark, out, key="country")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(Exception):
        write_counts(df, out, "country")


def test_write_keys(spark, scratch):
    df = spark.createDataFrame([("b",), ("B",), ("a b",)], "screen_name string")
    out = f"{scratch}/keys"
    write_keys(df, out, "screen_name")
    assert _text(out) == b"B\na b\nb\n"
    assert sorted(r[0] for r in read_keys(spark, out).collect()) == ["B", "a b", "b"]


def test_write_counts_in_top_k_order(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("x", 1), ("y", 5), ("z", 5)], "hashtag string, n bigint")
    out = f"{scratch}/top"
    write_counts(df, out, "hashtag", order=[F.col("n").desc(), F.col("hashtag").asc()])
    assert _text(out) == b"y\t5\nz\t5\nx\t1\n"


def test_tweet_table_versions(spark, scratch):
    from tweetlake.schema import TWEET_TABLE_SCHEMA
    from tweetlake.sources.tables import list_versions, read_current, write_new_version

    table = f"{scratch}/tweets"
    first = spark.createDataFrame([(1, None, "a", 1, 0, [], None, None)], TWEET_TABLE_SCHEMA)
    second = spark.createDataFrame([(2, None, "b", 1, 0, ["x"], "en", "France")], TWEET_TABLE_SCHEMA)
    write_new_version(first, table)
    write_new_version(second, table)
    assert list_versions(spark, table) == [1, 2]
    assert [r.tweet_id for r in read_current(spark, table).collect()] == [2]


def test_tweet_table_round_trips_in_both_formats(spark, scratch):
    import datetime as dt

    from tweetlake.schema import TWEET_TABLE_SCHEMA
    from tweetlake.sources.tables import read_tweets, write_tweets

    rows = [(9007199254740997001, dt.datetime(2020, 3, 2, 2, 24), "a\ttab\nline", 3000000000, 7,
             ["spark", None, "spark"], None, ""),
            (2, None, "", 1, 0, [], "en", "France")]
    df = spark.createDataFrame(rows, TWEET_TABLE_SCHEMA)
    for fmt in ("parquet", "json"):
        path = f"{scratch}/tweets-{fmt}"
        write_tweets(df, path, fmt)
        back = read_tweets(spark, path, fmt)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        with pytest.raises(Exception):
            write_tweets(df, path, fmt)


def test_projections(spark):
    from tests.fixtures import CLEAN, lines_df
    from tweetlake.operators.ranking import sort_by_key
    from tweetlake.operators.records import hashtag_lists, records, tweet_fields
    from tweetlake.sources.parse import parse_archive

    recs = records(parse_archive(lines_df(spark, CLEAN)))
    fields = tweet_fields(recs)
    assert fields.columns == ["id", "screen_name", "lang", "country"]
    assert fields.count() == 7
    assert sorted(len(r.hashtags) for r in hashtag_lists(recs).collect()) == [0, 0, 1, 1, 2, 2, 3]
    keys = [r.screen_name for r in sort_by_key(fields.filter("screen_name is not null"), "screen_name").collect()]
    assert keys == sorted(keys, key=lambda s: s.encode())
