"""Archives filed by day and daily count files, on made-up lines and on the tables."""

from datetime import date

import pytest

from tests.conftest import data
from tests.fixtures import DIRTY, lines_df
from tweetlake.operators.records import records
from tweetlake.plans import jobs
from tweetlake.plans import queries as Q
from tweetlake.sources.parse import parse_archive


def test_lines_are_filed_by_day_of_creation(spark, scratch):
    archive, out = f"{scratch}/lines.parquet", f"{scratch}/days"
    lines_df(spark, DIRTY + [DIRTY[0] + " \r\r"]).write.parquet(archive)
    jobs.archive_by_day_job(spark, archive, out)
    got = {}
    for day, value in jobs.lines_by_day(spark, out).collect():
        got.setdefault(day, []).append(value)
    assert {day: sorted(values) for day, values in got.items()} == {
        date(2020, 3, 2): sorted([*DIRTY[:3], DIRTY[0] + " "]),
        date(2020, 3, 3): sorted([*DIRTY[3:7], DIRTY[14]]),
        None: sorted([DIRTY[7], DIRTY[8], DIRTY[9], DIRTY[13]]),
    }
    corrupt = [r.value for r in spark.read.text(f"{out}/kind=corrupt").collect()]
    assert sorted(corrupt) == sorted([DIRTY[10], DIRTY[11], DIRTY[12]])
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.archive_by_day_job(spark, archive, out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_counts_add_up_to_each_total(spark, folder):
    daily = Q.daily_count_files_job(spark, data(folder)).persist()
    assert daily.count() == daily.select("kind", "day", "key").distinct().count()
    for kind, query, key in (("hashtags", Q.hashtag_counts_job, "hashtag"), ("countries", Q.country_counts_job, "country"),
                             ("languages", Q.language_counts_job, "lang")):
        summed = daily.filter(daily.kind == kind).groupBy("key").sum("n")
        assert sorted(map(tuple, summed.collect())) == sorted(tuple(r) for r in query(spark, data(folder)).select(key, "n").collect())


def test_one_sorted_file_per_kind_and_day(spark, scratch):
    archive, out = f"{scratch}/lines.parquet", f"{scratch}/counts"
    lines_df(spark, DIRTY).union(lines_df(spark, DIRTY[:1], archive="c000/2020-03-04T00.jsonl")).union(
        lines_df(spark, DIRTY[:1], archive="unnamed")).write.parquet(archive)
    jobs.daily_count_files_job(spark, archive, out)
    day = f"{out}/kind=hashtags/day=2020-03-03"
    assert spark.read.text(day).inputFiles().__len__() == 1
    assert [r.value for r in spark.read.text(day).collect()] == ["Spark\t1", "data\t2", "spark\t3", "vento\t1", "東京\t1"]
    rows = {(r["kind"], r["day"], r["key"]): r["n"] for r in jobs.daily_count_files(spark, out).collect()}
    assert rows["countries", date(2020, 3, 4), "France"] == rows["languages", None, "fr"] == 1


def test_lines_that_close_the_list_around_them_are_corrupt(spark):
    # Made-up lines that are no JSON by themselves.
    lines = ['{"id":1}],"a":[2', '{"id":1}],"items":[{"id":9}', '{"id":1} ] , "b":[{"id":2}', '{"id":1,"a":[{"b":1}],"c":[2]}']
    parsed = parse_archive(lines_df(spark, lines))
    assert [r["is_corrupt"] for r in parsed.sort("line_no").collect()] == [True, True, True, False]
    assert records(parsed).count() == 1
