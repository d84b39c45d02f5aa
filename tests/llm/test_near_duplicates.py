import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm import near_duplicates as module
from tweetlake.llm.near_duplicates import (drop_near_duplicates, edit_distance_within, near_duplicates, order_sketch,
                                           run_hashes, similar, text_links, told_by_anchors, word_hashes)
from tweetlake.session import RoundStore


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(seed, words, edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.randint(0, 1)] = rng.choices(["new", "other", "word"], k=rng.randint(0, 1))
    return words


def test_banded_distance_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(600):
        a = rng.choices("abcd", k=rng.randint(0, 14))
        b = edited(rng.random(), a, rng.randint(0, 4)) if a and rng.random() < 0.5 else rng.choices("abcd", k=rng.randint(0, 14))
        true = plain_distance(a, b)
        for limit in range(0, 15):
            assert edit_distance_within(a, b, limit) == (true if true <= limit else None), (a, b, limit)


def test_similar_uses_the_longer_text():
    a = list(range(100))
    assert similar(a, a[:80], 0.8) and not similar(a, a[:79], 0.8)
    assert similar([], [], 0.8) and not similar([], [1], 0.8)


def test_anchors_tell_no_more_than_the_alignment():
    rng, told = random.Random(6), {True: 0, False: 0, None: 0}
    for i in range(6000):
        a = rng.choices("abcdefghijklmnopqrstuvwxyz"[:rng.choice([5, 12, 26])], k=rng.randint(1, 40))
        b = edited(i, a, rng.randint(0, 15)) or ["a"]
        x, y = word_hashes(" ".join(a)), word_hashes(" ".join(b))
        verdict = told_by_anchors(run_hashes(x, 2), run_hashes(y, 2), 0.8)
        assert verdict in (None, similar(a, b, 0.8)), (a, b)
        told[verdict] += 1
    assert min(told.values()) > 300


def test_words_ignore_case_and_punctuation():
    assert word_hashes("One, TWO (three)").tolist() == word_hashes("one two three.").tolist()
    assert len(set(word_hashes("one two three one").tolist())) == 3
    assert len(word_hashes("?!")) == len(word_hashes(None)) == 0


def test_sketches_agree_more_for_closer_texts():
    first, second = text(1, 300).split(), text(2, 300).split()
    own, *others = (set(order_sketch(word_hashes(" ".join(words))).tolist())
                    for words in (first, first + ["end"], first[:150] + second[:150], first[150:] + first[:150], second))
    near, half, turned, other = (len(own & keys) for keys in others)
    assert near >= 44 and near > turned > other == 0  # the order counts
    assert 2 <= half <= 24


@pytest.mark.parametrize("length,recall", [(12, 0.9), (50, 0.99), (300, 0.99)])
def test_texts_close_to_the_threshold_become_candidates(length, recall):
    hits = 0
    for i in range(500):
        words = text(i, length).split()
        hits += bool(set(order_sketch(word_hashes(" ".join(words))).tolist())
                     & set(order_sketch(word_hashes(" ".join(replaced(i, words, 0.19)))).tolist()))
    assert hits >= recall * 500


def class_of(df):
    return {r["doc_id"]: r["class_id"] for r in df.collect()}


def test_copies_share_a_class_and_others_do_not(spark):
    passage = text(99, 60)  # stands in many documents that are otherwise different
    rows, expected = [], {}
    for group in range(12):
        words = text(group, 120 + 20 * group).split()
        for copy in range(6):
            doc_id = len(rows)
            rows.append((doc_id, " ".join(edited(doc_id, words, 3 * copy))))
            expected[doc_id] = 6 * group
    for i in range(40):
        expected[len(rows)] = len(rows)
        rows.append((len(rows), f"{text(1000 + i, 70)} {passage} {text(2000 + i, 30)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert class_of(near_duplicates(docs)) == expected


def test_brute_force_links_are_found(spark):
    rng = random.Random(3)
    base = [text(i, 80).split() for i in range(15)]
    rows = [(i, edited(i, base[i % 15], rng.randint(0, 14))) for i in range(90)]
    classes = class_of(near_duplicates(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")))
    links = [(a, b) for a, x in rows for b, y in rows if a < b and plain_distance(x, y) <= 0.2 * max(len(x), len(y))]
    assert len(links) > 100
    found = sum(classes[a] == classes[b] for a, b in links)
    assert found >= 0.99 * len(links)


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "lost id"), (None, None), (3, "\n\n"), (50, None)]
    docs = clashing(spark, rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["class_id"] for r in found}[50] == 50
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.select("text").collect()]
    assert sorted(t for t in texts if t is not None) == sorted(t for t in ODD_TEXTS + ["lost id"] if t is not None)
    assert texts.count(None) == 3


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_class_stays(spark):
    words = text(4, 200).split()
    rows = [(7, " ".join(words)), (3, " ".join(edited(1, words, 4))), (3, " ".join(edited(1, words, 4))), (9, text(5, 100))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9]


def replaced(seed, words, share):
    rng, words = random.Random(seed), list(words)
    for at in rng.sample(range(len(words)), int(share * len(words))):
        words[at] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_order_counts(spark):
    first, second = text(1, 300), text(2, 300)
    docs = spark.createDataFrame([(0, f"{first} {second}"), (1, f"{second} {first}")], "doc_id long, text string")
    assert class_of(near_duplicates(docs)) == {0: 0, 1: 1}


def test_pairs_close_to_the_threshold_are_found(spark):
    # Every class has two texts, so no third one can join them.
    rows = []
    for i in range(300):
        words = text(i, 300).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(replaced(i, words, 0.19)))]
    classes = class_of(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sum(classes[2 * i + 1] == 2 * i for i in range(300)) >= 297


def test_copies_within_a_large_template_group_are_found(spark):
    template, rows = text(0, 210).split(), []
    for i in range(200):
        words = template + text(i + 1, 90).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(replaced(i, words, 0.1)))]
    classes = class_of(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert classes == {i: i - i % 2 for i in range(400)}


def test_copies_that_share_only_common_passages_are_found(spark):
    # Either half stands in many texts, both of them together in two.
    halves, rows = [text(i, 150) for i in range(2)], []
    for i in range(60):
        rows += [(2 * i, f"{halves[0]} {text(100 + i, 150)}"), (2 * i + 1, f"{text(200 + i, 150)} {halves[1]}")]
    rows += [(500, f"{halves[0]} {text(300, 20)} {halves[1]}"), (501, f"{halves[0]} {text(301, 20)} {halves[1]}")]
    classes = class_of(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert classes == {i: i for i, _ in rows} | {501: 500}


def test_long_texts_align_in_little_memory():
    words = list(range(60_000))
    other = [w if w % 6 else -w for w in words]
    tracemalloc.start()
    assert similar(words, other, 0.8)
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()


def test_large_groups_of_several_classes(spark):
    # Each class shares all of the template's runs with the others; many copies of each.
    template, rows = text(0, 160).split(), []
    for i in range(6):
        words = template + text(i + 1, 60).split()
        rows += [(100 * i + copy, " ".join(replaced(copy, words, 0.02))) for copy in range(60)]
    classes = class_of(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert classes == {i: i // 100 * 100 for i, _ in rows}


@pytest.mark.parametrize("block_words", [1 << 20, 500])
def test_no_link_of_a_large_group_is_lost(spark, monkeypatch, block_words):
    # All texts share one key. Each resembles only the one before and the one after it.
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
    words, rows = list(range(100)), []
    for i in range(40):
        body = b"".join((w % 65536).to_bytes(2, "little") for w in words)
        rows.append((i, f"text {i:02}", (i << 20) + 100, bytearray(body), [7]))
        words = words[10:] + list(range(1000 + 10 * i, 1010 + 10 * i))
    sketches = spark.createDataFrame(rows, "doc_id long, digest string, text_tag long, body binary, keys array<long>")
    links = {tuple(sorted(r)) for r in text_links(sketches, RoundStore(spark, "test"), 0.8).collect()}
    assert links == {(f"text {i:02}", f"text {i + 1:02}") for i in range(39)}


def test_a_pair_of_several_large_groups_is_compared_once(monkeypatch):
    bodies = [np.arange(50 * i, 50 * i + 40, dtype=np.uint16).tobytes() for i in range(20)]
    keys = [[1, 2, 3] if i % 2 else [2, 3, 4] for i in range(20)]
    compared = Counter()
    monkeypatch.setattr(module, "similar_bodies", lambda *_: lambda a, b: compared.update([frozenset([a, b])]))
    for key in (1, 2, 3, 4):
        rows = [(key, (i << 20) + 40, body, i, 0, 0, 0, own) for i, (body, own) in enumerate(zip(bodies, keys)) if key in own]
        texts = pd.DataFrame(rows, columns=["key", "text", "body", "class", "part", "low", "high", "keys"])
        assert module.links_between(texts, 0.0) == []
    assert compared == Counter(map(frozenset, combinations(bodies, 2)))


def test_few_dropped_copies_need_no_shuffle_of_the_texts(spark, capsys):
    docs = spark.createDataFrame([(i, f"some words of a made-up text {i // 2}") for i in range(8)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drop_near_duplicates(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
