"""The archive questions on hand-written lines, with rows worked out by hand."""

import pytest

from tests.fixtures import CLEAN, DIRTY, lines_df
from tweetlake.operators import counts as C
from tweetlake.operators import ingest
from tweetlake.operators.ranking import top_count_levels, top_k
from tweetlake.operators.records import records
from tweetlake.sources.parse import parse_archive, parsed_records


def rows(df, order=True):
    out = [list(r) for r in df.collect()]
    return sorted(out, key=lambda r: [str(x) for x in r]) if order else out


@pytest.fixture(scope="module")
def clean(spark):
    return records(parse_archive(lines_df(spark, CLEAN)))


@pytest.fixture(scope="module")
def dirty(spark):
    return records(parse_archive(lines_df(spark, DIRTY)))


def test_country_counts(clean):
    assert rows(C.country_counts(clean)) == [["", 1], ["France", 2], ["United States", 1], ["null", 1]]


def test_language_counts_skip_missing_lang(clean, dirty):
    assert rows(C.language_counts(clean)) == [["en", 2], ["fr", 2], ["ja", 1], ["null", 1], ["und", 1]]
    assert rows(C.language_counts(dirty)) == [["en", 3], ["fr", 3], ["ja", 1], ["null", 1], ["und", 1]]


def test_user_tweet_count_is_case_sensitive(clean):
    assert rows(C.user_tweet_count(clean, "alice")) == [["alice", 2]]
    assert rows(C.user_tweet_count(clean, "nobody")) == []


def test_user_hashtags_count_repeats(clean):
    assert rows(C.user_hashtags(clean, "alice")) == [["Spark", 1], ["data", 2], ["spark", 2]]


def test_hashtag_counts_ignore_nested_and_authorless(clean):
    assert rows(C.hashtag_counts(clean)) == [
        ["Spark", 1], ["data", 2], ["spark", 3], ["vento", 1], ["東京", 1]]


def test_hashtag_frequency_matches_exactly(clean):
    assert rows(C.hashtag_frequency(clean, "spark")) == [["spark", 3]]
    assert rows(C.hashtag_frequency(clean, "#spark")) == []


def test_hashtag_users_are_distinct(clean):
    assert rows(C.hashtag_users(clean, "spark")) == [["alice"], ["bob"]]


def test_top_k_breaks_ties_by_tag(clean):
    assert rows(top_k(C.hashtag_counts(clean), "hashtag", 4), order=False) == [
        ["spark", 3], ["data", 2], ["Spark", 1], ["vento", 1]]
    with pytest.raises(ValueError):
        top_k(C.hashtag_counts(clean), "hashtag", -1)


def test_top_count_levels_collapse_ties(clean):
    counts = C.hashtag_counts(clean)
    assert rows(top_count_levels(counts, "hashtag", 4), order=False) == [
        ["東京", 1], ["data", 2], ["spark", 3]]
    assert rows(top_count_levels(counts, "hashtag", 0)) == []


def test_ingest_stats_partition_the_lines(spark):
    clean_stats = ingest.ingest_stats(parse_archive(lines_df(spark, CLEAN)))
    dirty_stats = ingest.ingest_stats(parse_archive(lines_df(spark, DIRTY)))
    assert rows(clean_stats) == [[9, 5, 2, 0, 2]]
    assert rows(dirty_stats) == [[15, 5, 2, 3, 5]]


def test_normalized_ids_stay_exact(spark):
    tweets = ingest.normalize_tweets(parse_archive(lines_df(spark, CLEAN)))
    got = {r.tweet_id: r for r in tweets.collect()}
    assert sorted(got) == [2, 3, 4, 5, 9007199254740997001]
    assert got[5].user_id == 3000000000
    assert got[9007199254740997001].hashtags == ["spark", "data", "spark"]
    assert str(got[2].created_at) == "2020-03-02 03:00:00"


def test_rejected_reasons_in_order(spark):
    rejected = ingest.rejected_lines(parse_archive(lines_df(spark, DIRTY)))
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {6: "incomplete", 7: "incomplete", 8: "delete", 9: "delete",
                       10: "incomplete", 11: "corrupt", 12: "corrupt", 13: "corrupt",
                       14: "incomplete", 15: "incomplete"}


def test_parsed_flags(spark):
    parsed = {r.line_no: r for r in parsed_records(lines_df(spark, DIRTY)).collect()}
    assert parsed[9].is_delete and not parsed[9].is_corrupt and parsed[9].has_lang
    assert parsed[12].is_corrupt and not parsed[12].is_delete and not parsed[12].has_user
    assert parsed[5].has_lang and parsed[5].lang is None
    assert parsed[10].has_lang is False
    assert parsed[6].hashtags is None and parsed[4].hashtags == []


def test_strict_parse_fails_on_corrupt_line(spark):
    with pytest.raises(Exception, match="corrupt archive line"):
        parse_archive(lines_df(spark, DIRTY), strict=True).collect()
    assert parse_archive(lines_df(spark, CLEAN), strict=True).count() == 9


def test_layout_does_not_change_counts(spark, scratch):
    """The same lines spread over several text files give the same totals."""
    from tweetlake.sources.lines import read_text_lines

    for i, chunk in enumerate([DIRTY[:4], DIRTY[4:9], DIRTY[9:]]):
        with open(f"{scratch}/part-{i}.jsonl", "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    lines = read_text_lines(spark, scratch, root=scratch)
    recs = records(parse_archive(lines))
    assert rows(C.hashtag_counts(recs)) == [
        ["Spark", 1], ["data", 2], ["spark", 3], ["vento", 1], ["東京", 1]]
    numbered = rows(lines.select("archive", "line_no"))
    assert numbered[:2] == [["part-0.jsonl", 1], ["part-0.jsonl", 2]]
    assert sorted(r[1] for r in numbered if r[0] == "part-2.jsonl") == [1, 2, 3, 4, 5, 6]


def test_text_lines_keep_carriage_returns(spark, scratch):
    from tweetlake.sources.lines import read_text_lines

    with open(f"{scratch}/a.jsonl", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"lang":"en"}\r\n\n{"lang":"fr"}\n')
    got = rows(read_text_lines(spark, scratch, root=scratch).select("line_no", "value"))
    assert got == [[1, '{"lang":"en"}\r'], [2, ""], [3, '{"lang":"fr"}']]


def test_profile_of_one_author(clean):
    assert rows(C.user_hashtag_profile(clean, "alice")) == [["alice", 2, 3, "data"]]
    assert rows(C.user_hashtag_profile(clean, "carol")) == [["carol", 1, 0, None]]
    assert rows(C.user_hashtag_profile(clean, "nobody")) == []


def test_hashtag_pairs_within_records(clean):
    assert rows(C.hashtag_pairs(clean)) == [["Spark", "data", 1], ["data", "spark", 1], ["spark", "東京", 1]]


def test_case_variants(clean):
    assert rows(C.hashtag_case_variants(clean)) == [["spark", "Spark", 1], ["spark", "spark", 3]]


def test_apply_deletes_removes_named_tweets(spark):
    from tweetlake.operators.tables import apply_deletes, deleted_ids

    parsed = parse_archive(lines_df(spark, CLEAN), extras=("delete",))
    kept = apply_deletes(ingest.normalize_tweets(parsed), deleted_ids(parsed))
    assert sorted(r.tweet_id for r in kept.collect()) == [3, 4, 5, 9007199254740997001]
    assert rows(deleted_ids(parsed)) == [[2]]


def test_upsert_prefers_larger_count_then_incoming(spark):
    from tweetlake.operators.tables import upsert_tweets

    schema = ("tweet_id bigint, created_at timestamp, text string, user_id bigint, "
              "retweet_count bigint, hashtags array<string>, lang string, country string")
    stored = spark.createDataFrame([(1, None, "old", 1, 5, [], "en", None),
                                    (2, None, "old", 1, 5, [], "en", None)], schema)
    incoming = spark.createDataFrame([(1, None, "new", 1, 5, [], "en", None),
                                      (2, None, "new", 1, 4, [], "en", None),
                                      (3, None, "new", 1, 0, [], "en", None)], schema)
    merged = upsert_tweets(stored, incoming)
    assert rows(merged.select("tweet_id", "text")) == [[1, "new"], [2, "old"], [3, "new"]]
    again = upsert_tweets(merged, incoming)
    assert rows(again) == rows(merged)


def test_distinct_first_record_counts(spark):
    repeated = CLEAN[:1] + CLEAN[:1]
    parsed = parse_archive(lines_df(spark, repeated))
    assert rows(ingest.distinct_tweet_hashtag_counts(parsed)) == [["data", 1], ["spark", 2]]
    assert rows(ingest.duplicate_tweet_ids(parsed)) == [[9007199254740997001, 2, 2]]


def test_arrival_delay(spark):
    lines = lines_df(spark, CLEAN[:3], archive="c000/2020-03-02T05.jsonl")
    got = rows(C.arrival_delay_counts(records(parse_archive(lines))))
    assert got == [[1, 1], [2, 1], [3, 1]]


def test_one_object_per_line(spark):
    # Made-up damaged lines: only the last four hold exactly one object.
    values = ['{"id":1} x', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":6}]', '{"id":NaN}', '{"id":6}],"length":1}', 'null', '7', None,
              '{"id":1}\r', ' {"id":2} ', '{"de\\u006cete":null}', '{"delete":{"status":{"id":2}}}']
    parsed = parse_archive(lines_df(spark, values)).orderBy("line_no").collect()
    assert [r.is_corrupt for r in parsed] == [True] * 9 + [False] * 4
    assert [r.is_delete for r in parsed] == [False] * 11 + [True] * 2
    assert [r.id for r in parsed[9:11]] == ["1", "2"]
