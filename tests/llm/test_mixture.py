import re
from collections import Counter

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm.mixture import mix_documents, mixture_shares

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    """Targets by sharing again and again, until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, free, target = sum(sizes.values()), set(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        free -= over
    return target


def corpus():
    sizes = {"b": 900, "a": 3, "é": 60, "z": 400, None: 30, "": 10, "Z": 2}
    rows = [(i, t, "a") for i, t in enumerate(ODD_TEXTS)]
    for source, n in sizes.items():
        rows += [(100 + len(rows) + i, text(i, 1 + i % 50), source) for i in range(n)]
    return rows + [(5, "equal row", "b")] * 7 + [(None, "no id", None), (None, None, "empty")]


def test_targets_and_budgets(spark):
    rows = corpus()
    found = mixture_shares(clashing(spark, rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert sum(sizes.values()) == sum(len(WORD.findall(t or "")) for _, t, _ in rows)
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    for source, target in plain_targets(sizes).items():
        assert abs(targets[source] - target) < 1e-6 * max(1, target)
        assert abs(taken[source] - target) <= 7


def test_same_seed_same_mix(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, source string")
    first, again, other = (sorted(map(str, mixture_shares(df, seed).collect())) for df, seed in (
        (docs, 1), (docs.repartition(5), 1), (docs, 2)))
    assert first == again != other


def test_mixed_documents_hold_the_words_taken(spark):
    docs = clashing(spark, [(*r, len(r[1] or "")) for r in corpus()], "doc_id long, text string, source string, n_chars int")
    mixed = mix_documents(docs)
    assert mixed.schema == docs.schema or mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(WORD.findall(r["text"] or ""))
        assert r["n_chars"] == len(r["text"] or "")
    taken = Counter()
    for r in mixture_shares(docs).collect():
        taken[r["source"]] += r["taken"]
    assert +words == +taken


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture_shares(docs).count() == mix_documents(docs).count() == 0
