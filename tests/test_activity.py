"""Sessions, retweets and names on made-up archive lines, with results worked out by hand."""

import json
from datetime import datetime

from tests.fixtures import lines_df
from tweetlake.operators.activity import author_sessions, retweet_reach, with_screen_names
from tweetlake.operators.records import records
from tweetlake.sources.parse import parse_archive

BIG = 9007199254740993017  # exact only as a 64-bit integer


def tweet(number, name, time, day="Mon Mar 02", user=1, **more):
    return json.dumps({"id": number, "created_at": f"{day} {time} +0000 2020", "text": "made up", "retweet_count": 0,
                       "user": {"id": user, "screen_name": name}, "entities": {"hashtags": []}} | more)


def at(day, hour, minute, second=0):
    return datetime(2020, 3, day, hour, minute, second)


def test_sessions_end_after_more_than_thirty_minutes(spark):
    lines = [
        tweet(4, "ann", "00:10:00", "Tue Mar 03"), tweet(1, "ann", "23:00:00"), tweet(2, "ann", "23:30:00"),
        tweet(3, "ann", "23:50:00"), tweet(3, "ann", "23:50:00"), tweet(5, "ann", "00:40:01", "Tue Mar 03"),
        tweet(6, "Ann", "23:10:00"), tweet(7, None, "23:10:00"), tweet(8, "ann", "noon"), '{"delete":null}', "",
    ]
    got = author_sessions(records(parse_archive(lines_df(spark, lines)))).collect()
    assert sorted(map(tuple, got)) == [
        ("Ann", at(2, 23, 10), at(2, 23, 10), 1),
        ("ann", at(2, 23, 0), at(3, 0, 10), 5),
        ("ann", at(3, 0, 40, 1), at(3, 0, 40, 1), 1),
    ]


def test_retweets_count_each_tweet_once(spark):
    lines = [
        tweet(BIG, "ann", "01:00:00"),
        tweet(2, "bob", "02:00:00", user=2, retweeted_status={"id": BIG}),
        tweet(2, "bob", "02:00:00", user=2, retweeted_status={"id": BIG}),
        tweet(3, "bob", "04:00:00", user=2, retweeted_status={"id": str(BIG)}),
        tweet(4, "cat", "03:00:00", user=3, retweeted_status={"id": BIG}),
        tweet(5, "cat", "05:00:00", user=3, retweeted_status={"id": 77}),
        tweet(6, "cat", "05:00:00", user=3, retweeted_status={"id": "none"}),
        tweet(7, "cat", "05:00:00", user=3, retweeted_status=None),
    ]
    got = retweet_reach(parse_archive(lines_df(spark, lines), extras=("retweeted_status",))).collect()
    assert sorted(map(tuple, got)) == [
        (77, 1, 1, at(2, 5, 0), at(2, 5, 0), False),
        (BIG, 3, 2, at(2, 2, 0), at(2, 4, 0), True),
    ]


def test_latest_name_and_ties(spark):
    lines = [tweet(1, "old", "01:00:00"), tweet(2, "new", "02:00:00"), tweet(3, "New", "02:00:00"),
             tweet(4, None, "03:00:00"), tweet(5, "bob", "01:00:00", user=2)]
    stored = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 3)], "tweet_id long, user_id long")
    got = with_screen_names(stored, parse_archive(lines_df(spark, lines))).collect()
    assert sorted(map(tuple, got)) == [(10, 1, "New"), (10, 1, "New"), (11, 2, "bob"), (12, 3, None)]
