"""Locate the tables of a dataset folder.

A dataset folder holds ``tweet_lines.parquet`` (the raw archive, one row per
line), ``talk_lines.parquet`` (a second archive, of groups of accounts that
follow one another), ``flat_tweets.parquet`` (the earlier typed archive) and
``saved_counts.parquet`` (lines of count files saved by earlier runs).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tweetlake.sources.lines import read_line_table
from tweetlake.sources.parse import parse_archive
from tweetlake.sources.tables import read_tweet_table
from tweetlake.operators.records import records
from tweetlake.schema import LEAVES

ARCHIVE = "tweet_lines.parquet"
TALK = "talk_lines.parquet"
STORED = "flat_tweets.parquet"
SAVED = "saved_counts.parquet"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, ARCHIVE))


def parsed_archive(spark: SparkSession, data_dir: str, extras: tuple[str, ...] = (),
                   leaves: tuple[str, ...] = LEAVES) -> DataFrame:
    return parse_archive(archive_lines(spark, data_dir), extras=extras, leaves=leaves)


def archive_records(spark: SparkSession, data_dir: str, extras: tuple[str, ...] = (),
                    leaves: tuple[str, ...] = LEAVES) -> DataFrame:
    """Records of the archive; ``leaves`` names the text fields a query reads."""
    return records(parsed_archive(spark, data_dir, extras, leaves))


def parsed_talk(spark: SparkSession, data_dir: str, extras: tuple[str, ...] = ()) -> DataFrame:
    """Every line of the second archive, parsed."""
    return parse_archive(read_line_table(spark, table_path(data_dir, TALK)), extras=extras)


def stored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tweet_table(spark, table_path(data_dir, STORED))


def saved_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (spark.read.parquet(table_path(data_dir, SAVED))
            .select("run", "line_no", "value"))
