import random

from tweetlake.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, vector array<double>"


def brute_force(rows, queries, k):
    out = set()
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    for q, x in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(x, v)), i) for i, v in usable if i != q and len(v) == len(x))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows, queries, **options):
    return {tuple(r) for r in top_inner_products(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                                 spark.createDataFrame(queries, SCHEMA), **options).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 60) for _ in range(24)] for _ in range(5)]
    rows = [(i, [float(int(rng.gauss(m, 15))) for m in centres[i % 5]]) for i in range(1500)]
    queries = rows[::50]
    assert found(spark, rows, queries, k=5) == brute_force(rows, queries, 5)
    assert found(spark, rows, queries, k=3, block=7) == brute_force(rows, queries, 3)


def test_ties_short_tables_and_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (4, [1.0, 0.0]), (9, [1.0, 0.0]), (1, None), (2, []), (3, [None, 1.0]), (None, [9.0, 9.0]),
            (7, [1.0, 1.0, 1.0]), (8, [0.0, -3.0])]
    queries = [rows[0], rows[7], rows[3]]
    assert found(spark, rows, queries, k=5) == brute_force(rows, [rows[0]], 5) == {(5, 1, 4, 1), (5, 2, 9, 1), (5, 3, 8, 0)}


def test_large_components_stay_exact(spark):
    rows = [(1, [2.0 ** 31, 1.0]), (2, [2.0 ** 31, 1.0]), (3, [2.0 ** 31, 2.0])]
    assert found(spark, rows, rows[:1], k=2) == {(1, 1, 3, 2 ** 62 + 2), (1, 2, 2, 2 ** 62 + 1)}


def test_empty_tables(spark):
    assert found(spark, [], [], k=5) == set() == found(spark, [(1, [1.0])], [], k=5)
