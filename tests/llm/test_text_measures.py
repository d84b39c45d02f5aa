"""Token counts, languages and quality rules."""

import math
import os
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm.language_id import identify, language_of, learn_filters, sequences
from tweetlake.llm.quality_rules import (base_failed, keep_good_documents, log_binomial_cdf, measure_text, quality_verdicts,
                                         safe_cutoffs)
from tweetlake.llm.token_counts import START, PieceTrie, ranked_scores, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_pieces(word, scores):
    """Pieces of one word, worked out on its own."""
    word, low = START + word, min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * low, best[end - 1][1] - size)]
        options += [(best[at][0] + scores[word[at:end]], best[at][1] - 1) for at in range(end) if word[at:end] in scores]
        best.append(max(options))
    return -best[-1][1]


def test_trie_counts_equal_single_words():
    scores = {START: -3.0, START + "a": -1.0, "a": -2.0, "ab": -2.5, "b": -2.0, "abab": -3.5, "ba": -2.2, "é": -4.0}
    rng = random.Random(1)
    words = ["".join(rng.choices("aabbé漢", k=rng.randint(1, 12))) for _ in range(2000)] + ["ab" * 400]
    trie = PieceTrie(scores, max_nodes=500)  # starts anew many times
    for word in words:
        assert trie.count(word) == plain_pieces(word, scores), word
    assert trie.count(" ".join(words)) == sum(plain_pieces(w, scores) for w in words)
    assert trie.nodes <= 500 + 257  # also within one text


def test_token_counts(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(0, "the same"), (None, "the same")]
    found = token_counts(clashing(spark, rows, "doc_id long, text string"), MODEL).collect()
    scores = ranked_scores(MODEL)
    pieces = lru_cache(None)(lambda word: plain_pieces(word, scores))
    plain = lambda t: sum(map(pieces, (t or "").split())) if max(map(len, (t or "").split()), default=0) < 2000 else None
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"]) for r in found)
    want = sorted((i is None, i or 0, plain(t)) for i, t in rows if plain(t) is not None)
    assert set(want) <= set(got) and len(got) == len(rows)


def test_languages_of_held_out_texts(spark):
    # Made-up languages that share letters but not their sequences.
    syllables = {"aa": ["tion", "the", "ing", "er"], "bb": ["keit", "sch", "ung", "er"], "cc": ["eau", "que", "ing", "er"]}
    rng = random.Random(8)
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    train = [(make(lang, 60), lang if rng.random() > 0.03 else "aa") for lang in syllables for _ in range(150)]
    train += [(None, "aa"), ("some text", None), ("", "bb"), ("123", "dd")]
    filters = learn_filters(spark.createDataFrame([(i, *row) for i, row in enumerate(train)], "doc_id long, text string, lang string"),
                            size=1 << 16)
    assert filters.languages == ("aa", "bb", "cc", "dd")
    tests = [(lang, make(lang, 12)) for lang in syllables for _ in range(50)]
    df = clashing(spark, tests + [("und", t) for t in (None, "", "12 %", "٣")], "want string, text string")
    got = df.select("want", language_of(spark, df["text"], filters).alias("found")).collect()
    assert all(0 <= r["found"]["score"] <= 1 for r in got)
    assert all(r["found"]["lang"] == "und" for r in got if r["want"] == "und")
    assert sum(r["found"]["lang"] == r["want"] for r in got) >= 0.98 * len(got)


def test_nothing_learned(spark):
    filters = learn_filters(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify("some words", filters, filters.false_positives()) == ("und", 0.0)


def test_long_texts_come_in_whole():
    t = "ab cde " * 400_000
    assert sum(map(len, sequences(t))) == len(" " + t.strip() + " ") - 3
    assert len(np.unique(np.concatenate(list(sequences(t))))) == 7


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(t):
    t = t or ""
    words = WORD.findall(t)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)} if len(windows) < 500 else None
    lines = [line for line in t.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)),
            sum(line in lines[:i] for i, line in enumerate(lines)), repeated if repeated is None else len(repeated))


def test_measures_equal_plain_counts():
    rng = random.Random(3)
    texts = [t for t in ODD_TEXTS if len(t or "") < 3000]
    texts += ["".join(rng.choices(["a ", "b ", "c", "\n", "é\x1c", "#", "| ", " ", "A! "], k=60)) for _ in range(500)]
    for t in texts:
        assert measure_text(t)[:5] == plain_measures(t), repr(t)


def test_binomial_bound_is_exact():
    for hits, trials, p in ((0, 10, 0.1), (3, 50, 0.05), (20, 40, 0.5)):
        exact = sum(math.comb(trials, i) * p ** i * (1 - p) ** (trials - i) for i in range(hits + 1))
        assert abs(math.exp(log_binomial_cdf(hits, trials, p)) - exact) < 1e-12


def test_cutoffs_need_proof_and_a_gain():
    levels, trial, bad = np.array([[0, 0], [30, 0], [0, 20]]), np.array([1000, 0, 0]), np.array([0, 100, 50])
    assert safe_cutoffs(levels, trial, np.array([5000, 0, 0]), bad, 0.002, math.log(0.01)) == {0: 30, 1: 20}
    # Too few labels to show that so few good documents are lost.
    assert safe_cutoffs(levels, trial, np.array([200, 0, 0]), bad, 0.002, math.log(0.01)) == {}
    assert safe_cutoffs(levels, trial, np.array([5000, 0, 0]), 0 * bad, 0.5, math.log(0.01)) == {}
    # The second cutoff would lose too many together with the first.
    assert safe_cutoffs(levels, trial, np.array([5000, 0, 40]), bad, 0.002, math.log(0.01)) == {0: 30}


def test_all_signals_share_one_allowance(spark):
    # Made-up documents: 700 good ones are enough for 1% at 95%, not for a fifth of it.
    rows = [(i, " ".join(w + "%" * (i % 8 == 0) for w in text(i, 60).split()), "en") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(800)], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality_verdicts(docs, labels).collect()} == {i: i % 8 != 0 for i in range(800)}


def test_learned_rules_drop_bad_documents_only(spark):
    # Made-up documents: the bad ones carry a symbol after every second word.
    def document(i):
        words = text(i, 80).split()
        return " ".join(w + "%" * (i % 5 == 0 and n % 2) for n, w in enumerate(words))

    rows = [(i, document(i), "en") for i in range(6000)] + [(9000, document(5), "xx"), (9001, None, None), (9002, "short", "en"), (1, document(1), "en")]
    docs = clashing(spark, rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(0, 6000)] + [(None, 1, 0), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = quality_verdicts(docs, labels).collect()
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert len(found) == len(rows)
    assert all(kept[i] == (i % 5 != 0) for i in range(6000))
    assert kept[9000] and not kept[9001] and not kept[9002]  # nothing is known about texts in "xx"
    stayed = keep_good_documents(docs, labels)
    assert stayed.columns == docs.columns
    assert sorted(r["doc_id"] for r in stayed.select("doc_id").collect()) == sorted(r["doc_id"] for r in found if r["kept"])


def test_without_labels_the_base_rules_decide(spark):
    docs = spark.createDataFrame([(1, text(1, 60), "en"), (2, "a b c " * 40, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_verdicts(docs, labels)
    assert {r["doc_id"]: (r["kept"], r["failed"]) for r in found.withColumn("failed", base_failed(found["m"])).collect()} == {
        1: (True, False), 2: (False, True)}
    assert quality_verdicts(docs.limit(0), labels).count() == 0


def test_kept_documents_are_measured_in_one_pass(spark, capsys):
    docs = spark.createDataFrame([(i, text(i, 80), "en") for i in range(4)], "doc_id long, text string, lang string")
    keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
