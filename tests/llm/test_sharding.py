import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, clashing
from tweetlake.llm.sharding import even_tree, place_documents, shard_of

TREE = {"a": {"a1": {0: 1.0, 1: 3.0}, "a2": {2: 2.0}}, "b": {"b1": {3: 2.0, 4: 0.0}, "b2": {5: 2.0}}}


def shards(spark, tree, n=20_000, **options):
    return [r[0] for r in spark.range(n).select(shard_of(F.col("id"), tree, **options)).collect()]


def test_shares_follow_the_weights(spark):
    found = Counter(shards(spark, TREE))
    assert set(found) == {0, 1, 2, 3, 5}
    for shard, weight in {0: 1, 1: 3, 2: 2, 3: 2, 5: 2}.items():
        assert found[shard] == pytest.approx(2000 * weight, rel=0.08)


def test_only_heavier_subtrees_take_rows(spark):
    heavier = {"a": {"a1": {0: 1.0, 1: 5.0}, "a2": {2: 2.0}}, "b": TREE["b"]}
    moves = Counter((x, y) for x, y in zip(shards(spark, TREE), shards(spark, heavier)) if x != y)
    assert moves and not {y for _, y in moves} & {3, 5}  # nothing enters the other region
    assert all(y in (0, 1) or x in (3, 5) for x, y in moves)  # within its own region, only the heavier rack gains
    assert not moves[1, 0]


@pytest.mark.parametrize("count", [1, 15, 16, 17, 20])
def test_a_new_region_moves_rows_to_itself_only(spark, count):
    if count < 16:  # such a shard fills up a rack
        assert set(shards(spark, even_tree(count), 2000)) == set(range(count))
        return
    before, after = shards(spark, even_tree(count)), shards(spark, even_tree(count + 1))
    assert {y for x, y in zip(before, after) if x != y} == {count}
    assert after.count(count) == pytest.approx(20_000 / (count + 1), rel=0.1)


def test_seeds_give_other_draws(spark):
    assert shards(spark, TREE, 500) != shards(spark, TREE, 500, seed=1)


@pytest.mark.parametrize("weights", [{0: -1.0, 1: 2.0}, {0: 0.0}, {0: float("inf")}, {0: float("nan")}, {}])
def test_bad_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), {"r": {"k": weights}})


def test_odd_rows(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "lost id"), (None, None), (3, "x"), (3, "x")] + [(i, "same") for i in range(100, 400)]
    docs = clashing(spark, rows, "doc_id long, text string")
    found = place_documents(docs, even_tree(16), even_tree(17)).collect()
    key = lambda values: sorted(map(repr, values))
    assert key((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == key(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == len({r["shard"] for r in found if r["doc_id"] == 3}) == 1


def test_slots_without_gaps_over_many_slices(spark, monkeypatch):
    monkeypatch.setattr("tweetlake.llm.sharding.SLICE", 100)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = place_documents(docs, even_tree(3))
    assert placed.filter("grown_shard is not null").count() == 0
    for r in placed.groupBy("shard").agg(F.min("slot"), F.max("slot"), F.count_distinct("slot"), F.count("*")).collect():
        assert r[1] == 0 and r[2] + 1 == r[3] == r[4]


def test_empty_table(spark):
    assert place_documents(spark.createDataFrame([], "doc_id long, text string"), even_tree(2)).count() == 0
