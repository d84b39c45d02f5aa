"""Column expressions shared by the operators."""

from tweetlake.functions.columns import (
    archive_hour,
    key_text,
    strict_bigint,
    tweet_time,
    utc_day,
    utc_hour,
)

__all__ = ["archive_hour", "key_text", "strict_bigint", "tweet_time", "utc_day", "utc_hour"]
