"""Physical plans: one JSON parse, no Python, ranked top-k, pruned scans."""

from tests.conftest import data
from tweetlake.operators import counts as C
from tweetlake.operators.ranking import top_k
from tweetlake.plans.inputs import archive_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_parse_and_no_python(spark):
    recs = archive_records(spark, data("sf0.001"))
    plan = _plan(C.hashtag_frequency(recs, "neloow"))
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark):
    recs = archive_records(spark, data("sf0.001"))
    assert "TakeOrderedAndProject" in _plan(top_k(C.hashtag_counts(recs), "hashtag", 10))


def test_table_scan_reads_only_tags(spark):
    from pyspark.sql import functions as F

    from tweetlake.plans.inputs import stored_tweets

    tags = stored_tweets(spark, data("sf0.001")).select(F.explode("hashtags"))
    plan = _plan(tags)
    assert "ReadSchema: struct<hashtags:array<string>>" in plan


def test_archive_lines_are_not_dealt_anew(spark):
    assert "RoundRobin" not in _plan(archive_records(spark, data("sf0.001")))


def test_one_task_sorts_a_single_count_file(spark):
    from pyspark.sql import functions as F

    from tweetlake.sources.counts import _sorted

    plan = _plan(_sorted(spark.range(9), [F.col("id").asc()], single_file=True))
    assert "Coalesce" not in plan and "rangepartitioning" not in plan
    assert plan.index("Sort [id") < plan.index("Exchange")
