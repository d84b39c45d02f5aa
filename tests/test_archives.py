"""Clean archives and the field report, against plain Python on the tables and on made-up lines."""

import json
from collections import Counter

import pytest

from tests.conftest import data
from tests.fixtures import DIRTY, lines_df
from tweetlake.operators.archives import field_report, fields_of
from tweetlake.plans import jobs
from tweetlake.plans import queries as Q
from tweetlake.plans.inputs import archive_lines, parsed_archive, parsed_talk


def whole(value):
    """A 64-bit integer given as a JSON number or a digit string, else None."""
    text = str(value)
    number = int(text) if not isinstance(value, bool) and text.isascii() and text.removeprefix("-").isdigit() else None
    return number if number is not None and -2**63 <= number < 2**63 else None


def expected_records(archives):
    """The clean archive by plain loops over ``(archive, line_no, value)`` records and notices."""
    deleted, best = set(), {}
    for _, notices in archives:
        for value in notices:
            status = (json.loads(value)["delete"] or {}).get("status") or {}
            deleted.add(whole(status.get("id")))
    deleted.discard(None)
    for source, (rows, _) in enumerate(archives):
        for archive, line_no, value in rows:
            tweet = json.loads(value)
            key, original = whole(tweet.get("id")), whole((tweet.get("retweeted_status") or {}).get("id"))
            if key not in deleted and original not in deleted:
                place = (archive.encode(), line_no, source)
                key = place if key is None else key
                best[key] = min(best.get(key, (place, value)), (place, value))
    return Counter((archive.decode(), line_no, value) for (archive, line_no, _), value in best.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_archive_equals_plain_loops(spark, folder):
    archives = []
    for parsed in (parsed_archive(spark, data(folder)), parsed_talk(spark, data(folder))):
        rows = parsed.filter("not is_corrupt").select("archive", "line_no", "value", "is_delete").collect()
        archives.append(([tuple(r)[:3] for r in rows if not r.is_delete], [r.value for r in rows if r.is_delete]))
    assert Counter(map(tuple, Q.clean_archives_job(spark, data(folder)).collect())) == expected_records(archives)


def test_clean_archive_files(spark, scratch):
    # Made-up records: a deleted tweet, its retweet, a repeated tweet and two without a readable id.
    first = ['{"id":2}', '{"id":"3","n":1}', '{"id":5,"retweeted_status":{"id":4}}', '{"id":""}', '{"delete":{"status":{"id":2}}}']
    second = ['{"id":3,"n":2}', '{"id":9223372036854775807}', '{"limit":{}}', '{"delete":{"status":{"id":"4"}}}', '{"id":']
    lines_df(spark, first, "b.jsonl").union(lines_df(spark, first, "b.jsonl")).write.parquet(f"{scratch}/1.parquet")
    lines_df(spark, second, "a/x.jsonl").write.parquet(f"{scratch}/2.parquet")
    out = f"{scratch}/out"
    kept = jobs.clean_archives_job(spark, f"{scratch}/1.parquet", out, f"{scratch}/2.parquet")
    assert sorted(map(tuple, kept.collect())) == [
        ("a/x.jsonl", 1, second[0]), ("a/x.jsonl", 2, second[1]), ("a/x.jsonl", 3, second[2]), ("b.jsonl", 4, first[3])]
    written = spark.read.schema("value string, kind string, archive string").text(out)
    assert sorted(r.value for r in written.filter("kind = 'records' and archive = 'a/x.jsonl'").collect()) == sorted(second[:3])
    assert written.filter("kind = 'notices'").count() == 3
    assert len(written.filter("kind = 'records'").inputFiles()) == 4  # a file per kind and archive name
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.clean_archives_job(spark, f"{scratch}/1.parquet", out)


def test_fields_of_odd_lines():
    assert fields_of(' {"a":{"b":[1,"x",[null]],"":true},"a":1.5e3,"\\u0061.c":{}} ') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "string"), ("a.b[]", "array"), ("a.b[][]", "null"),
        ("a.", "boolean"), ("a", "number"), ("a.c", "object")}
    assert fields_of('{"":{"x":' + "9" * 5000 + "}}") == {("", "object"), (".x", "number")}
    for line in (None, "", "[]", "3", '{"a":NaN}', '{"a":1}{}', '{"a":1', "[" * 200_000, '{"a":"\t"}'):
        assert fields_of(line) == set()


def test_field_report_counts_lines(spark):
    report = field_report(lines_df(spark, [*DIRTY, '{"\\ud800":1}']))
    got = {(r.path, r.kind): r.n for r in report.collect()}
    assert got["entities.hashtags[].text", "string"] == 6 and got["place", "null"] == 1 and got["?", "number"] == 1
    assert got["id", "number"] == 8 and got["id", "string"] == 1 and got["delete.status.id", "number"] == 1
    assert field_report(lines_df(spark, [])).count() == 0


def test_every_sound_line_is_in_the_field_report(spark):
    lines = archive_lines(spark, data("sf0.001"))
    tops = Counter(field for r in lines.collect() for field in fields_of(r.value))
    assert {(r.path, r.kind): r.n for r in Q.archive_field_report(spark, data("sf0.001")).collect()} == tops
