"""Learned models on small rows built here, checked by held-out accuracy.

All sentences and tags below are made up for the tests.
"""

import random

import pytest

from tweetlake.operators import learn as L

ENGLISH = "the weather is nice and the children walk to the river with their friends".split()
FRENCH = "le temps est beau et les enfants marchent vers la rivière avec leurs amis".split()
SPANISH = "el tiempo es bueno y los niños caminan hacia el río con sus amigos".split()


def _sentences(words, n, rng):
    return [" ".join(rng.choice(words) for _ in range(8)) for _ in range(n)]


def test_language_model_held_out(spark):
    rng = random.Random(3)
    rows = []
    for lang, vocab in (("en", ENGLISH), ("fr", FRENCH), ("es", SPANISH)):
        rows += [(t, lang) for t in _sentences(vocab, 60, rng)]
    rng.shuffle(rows)
    train, test = rows[:120], rows[120:]
    model = L.train_language_model(spark.createDataFrame(train, "text string, lang string"))
    held = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(test)],
                                 "id int, text string, lang string")
    got = {r.id: r.predicted_lang for r in L.predict_language(model, held, ["id"]).collect()}
    right = sum(1 for i, (_, lang) in enumerate(test) if got[i] == lang)
    assert right >= 0.9 * len(test)


def test_suggestions_follow_word_tag_links(spark):
    rng = random.Random(5)
    topics = {"rain": ["umbrella", "cloud", "storm"], "goal": ["ball", "striker", "stadium"],
              "bake": ["flour", "oven", "dough"]}
    filler = ["today", "really", "maybe", "people", "look", "there", "again", "quite"]
    tagged, held = [], []
    for tag, vocab in topics.items():
        for i in range(40):
            text = " ".join(rng.choice(vocab + filler) for _ in range(6)) + " " + vocab[i % 3]
            (held if i % 5 == 0 else tagged).append((text, tag))
    train = spark.createDataFrame([(t, [tag]) for t, tag in tagged], "text string, hashtags array<string>")
    assoc = L.tag_associations(train)
    untagged = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(held)], "tweet_id int, text string")
    best = {r.tweet_id: r.hashtag for r in L.suggest_hashtags(untagged, assoc, "tweet_id", k=1).collect()}
    right = sum(1 for i, (_, tag) in enumerate(held) if best.get(i) == tag)
    assert right >= 0.9 * len(held)


def test_rare_tags_and_common_words_are_suggested(spark):
    rows = [("every tweet here", ["common"])] * 30 + [("every zebra", ["once"])]
    assoc = L.tag_associations(spark.createDataFrame(rows, "text string, hashtags array<string>"))
    untagged = spark.createDataFrame([(1, "a zebra"), (2, "every day"), (3, "unseen"), (4, None)], "tweet_id int, text string")
    got = {(r.tweet_id, r["rank"]): r.hashtag for r in L.suggest_hashtags(untagged, assoc, "tweet_id").collect()}
    assert got[1, 1] == "once" and {got[2, 1], got[2, 2]} == {"common", "once"}
    assert {tweet for tweet, _ in got} == {1, 2}
    assert L.tag_associations(spark.createDataFrame([], "text string, hashtags array<string>")).count() == 0


def test_blocks_of_tweets_get_each_word_once(spark, monkeypatch):
    tweets = spark.createDataFrame([(i % 2, ["often", f"w{i % 3}"]) for i in range(60)], "block int, words array<string>")
    tags = [("often", [("a", 1.0)]), ("w1", [("b", 2.0)])]
    assoc = spark.createDataFrame(tags, "word string, tags array<struct<hashtag:string,score:double>>")
    assert L.words_of_blocks(tweets, assoc).count() == 4

    monkeypatch.setattr(L, "TWEETS_PER_BLOCK", 40)
    monkeypatch.setattr(L, "KEYS_AT_ONCE", 7)
    rng = random.Random(2)
    known = {f"w{i}": {f"t{t}": rng.randint(-3, 9) / 4 for t in rng.sample(range(12), rng.randint(1, 6))} for i in range(30)}
    texts = [(rng.choice([None, 10 ** 18 + rng.randrange(90)]), " ".join(f"w{rng.randrange(40)}" for _ in range(6))) for _ in range(200)]
    assoc = spark.createDataFrame([(w, list(t.items())) for w, t in known.items()], assoc.schema)
    sums = {}
    for key, text in texts:
        for word in set(text.split()):
            for tag, score in known.get(word, {}).items():
                sums.setdefault(key, {}).setdefault(tag, 0.0)
                sums[key][tag] += score
    expected = {(key, rank, tag, score) for key, tags in sums.items()
                for rank, (tag, score) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    got = L.suggest_hashtags(spark.createDataFrame(texts, "id long, text string"), assoc, "id")
    assert got.columns == ["id", "rank", "hashtag", "score"] and set(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_topics_separate_vocabularies(spark, seed):
    rng = random.Random(seed)
    docs = [("", []), (None, None)]
    for tag, vocab in (("sport", ["ball", "goal", "match", "team", "score"]),
                       ("food", ["bread", "cheese", "soup", "salad", "cake"])):
        for i in range(80):
            docs.append((" ".join(rng.choice(vocab) for _ in range(10)), [tag] if i else [tag, f"once-{tag}", None]))
    df = spark.createDataFrame(docs, "text string, hashtags array<string>")
    result = L.topic_clusters(df, k=2, seed=seed).collect()
    topics = {tuple(r.hashtag for r in sorted(result, key=lambda r: r["rank"]) if r.topic == topic) for topic in (0, 1)}
    assert topics == {("sport", "once-sport"), ("food", "once-food")}  # rare tags are counted too
    assert {(r["rank"], r.weight, r.tweets) for r in result} == {(1, 1.0, 80), (2, 1 / 80, 80)}


def test_topics_of_few_tweets(spark):
    rows = [("a single tweet", ["tag"])] * 2 + [("another one", ["other"])]
    for n, tags in ((0, []), (2, ["tag"]), (3, ["other", "tag"])):
        few = spark.createDataFrame(rows[:n], "text string, hashtags array<string>")
        assert sorted(r.hashtag for r in L.topic_clusters(few).collect()) == tags
