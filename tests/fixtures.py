"""Hand-written archive lines. All accounts, ids and texts are made up for the tests."""

CLEAN = [
    '{"id":9007199254740997001,"created_at":"Mon Mar 02 02:24:00 +0000 2020","text":"repeated tag","retweet_count":0,"lang":"fr","user":{"id":1,"screen_name":"alice"},"place":{"country":"France"},"entities":{"hashtags":[{"text":"spark"},{"text":"data"},{"text":"spark"}]}}',
    '{"id":2,"created_at":"Mon Mar 02 03:00:00 +0000 2020","text":"case variant","retweet_count":4,"lang":"en","user":{"id":1,"screen_name":"alice"},"place":null,"entities":{"hashtags":[{"text":"Spark"},{"text":"data"}]}}',
    '{"id":3,"created_at":"Mon Mar 02 04:00:00 +0000 2020","text":"escapes\\n\\ud83c\\udf3f","retweet_count":1,"lang":"en","user":{"id":2,"screen_name":"bob"},"place":{"country":"United States"},"entities":{"hashtags":[{"text":"spark"},{"text":"\\u6771\\u4eac"}]}}',
    '{"id":4,"created_at":"Tue Mar 03 00:00:00 +0000 2020","text":"RT #hidden","retweet_count":0,"lang":"ja","user":{"id":2,"screen_name":"bob"},"entities":{"hashtags":[]},"retweeted_status":{"user":{"screen_name":"alice"},"entities":{"hashtags":[{"text":"hidden"}]}}}',
    '{"id":5,"created_at":"Tue Mar 03 01:00:00 +0000 2020","text":"null lang","retweet_count":0,"lang":null,"user":{"id":3000000000,"screen_name":"Alice"},"place":{"country":""},"entities":{"hashtags":[{"text":"vento"}]}}',
    '{"id":6,"created_at":"Tue Mar 03 02:00:00 +0000 2020","text":"null leaves","retweet_count":0,"lang":"und","user":{"id":4,"screen_name":"carol"},"place":{"country":null},"entities":{"hashtags":null}}',
    '{"id":7,"created_at":"Tue Mar 03 03:00:00 +0000 2020","text":"no author","retweet_count":0,"lang":"fr","user":null,"place":{"country":"France"},"entities":{"hashtags":[{"text":"spark"}]}}',
    '{"delete":{"status":{"id":2}}}',
    '{"delete":null,"lang":"en","user":{"id":1,"screen_name":"alice"},"entities":{"hashtags":[{"text":"spark"}]}}',
]

# Made-up damaged lines: a limit notice, truncated JSON, a blank line, an
# array of two objects, a record without the fields of a complete tweet,
# and a tweet whose id is not a number.
DIRTY = CLEAN + [
    '{"limit":{"track":3}}',
    '{"lang":"en","user":{"screen_na',
    '',
    '[{"lang":"en"},{"lang":"fr"}]',
    '{"id":8,"lang":"en","user":{"id":5,"screen_name":"dave"}}',
    '{"id":"abc","created_at":"Tue Mar 03 04:00:00 +0000 2020","text":"bad id","retweet_count":0,"lang":"fr","user":{"id":6,"screen_name":"erin"},"entities":{"hashtags":[]}}',
]


def lines_df(spark, values, archive="c000/2020-03-03T05.jsonl"):
    rows = [(archive, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "archive string, line_no bigint, value string")
