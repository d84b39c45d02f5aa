"""Graph jobs against brute-force versions on small graphs built here."""

import numpy as np

from tweetlake.operators.graph import connected_components, label_propagation, pagerank


def brute_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    weights = np.zeros((n, n))
    for s, d, w in edges:
        weights[index[d], index[s]] += w
        out[index[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        sink = r[out == 0].sum()
        contrib = weights @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - damping) / n + damping * (contrib + sink / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # A made-up retweet graph with a self-loop, a sink and repeated edges.
    edges = [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0),
             ("d", "c", 1.0), ("d", "c", 1.0), ("e", "e", 1.0), ("e", "f", 1.0), ("a", "g", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.vertex: r.rank for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) < 1e-8, v


def brute_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members, key=lambda s: s.encode()) for members in groups.values() for v in members}


def test_components_of_a_long_chain(spark):
    names = [f"v{i:03d}" for i in range(60)]
    edges = [(names[i], names[i + 1]) for i in range(0, 59, 1) if i != 30]
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    vertices = names + ["x", "y", "z", "lonely"]
    got = {r.vertex: r.component for r in connected_components(
        spark.createDataFrame([(v,) for v in vertices], "vertex string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == brute_components(vertices, [e for e in edges if e[0] != e[1]])


def test_label_propagation_splits_two_cliques(spark):
    left = ["a", "b", "c", "d"]
    right = ["p", "q", "r", "s"]
    edges = [(x, y, 1.0) for grp in (left, right) for x in grp for y in grp if x < y]
    edges.append(("d", "p", 1.0))
    labels = {r.vertex: r.label for r in label_propagation(
        spark.createDataFrame([(v,) for v in left + right + ["solo"]], "vertex string"),
        spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
    assert len({labels[v] for v in left}) == 1
    assert len({labels[v] for v in right}) == 1
    assert labels["a"] != labels["p"]
    assert labels["solo"] == "solo"


def test_label_propagation_settles_on_a_star(spark):
    leaves = [f"leaf{i}" for i in range(6)]
    edges = [("hub", leaf, 1.0) for leaf in leaves]
    labels = {r.vertex: r.label for r in label_propagation(
        spark.createDataFrame([(v,) for v in ["hub"] + leaves], "vertex string"),
        spark.createDataFrame(edges, "src string, dst string, w double"), max_rounds=10).collect()}
    assert len(set(labels.values())) == 1


def test_unsettled_results_are_errors(spark):
    import pytest

    from tweetlake.operators.graph import label_propagation, pagerank

    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("d", "a", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "vertex string")
    with pytest.raises(RuntimeError):
        label_propagation(vertices, edges, max_rounds=1)
