"""Groups of nearly equal texts, against a comparison of all pairs. The texts are made up."""

import json
import random

from tests.fixtures import lines_df
from tweetlake.operators.copies import copied_text_groups, likely_pairs
from tweetlake.session import RoundStore
from tweetlake.sources.parse import parse_archive


def groups_of(spark, lines):
    parsed = parse_archive(lines_df(spark, lines), extras=("retweeted_status",))
    return sorted(map(tuple, copied_text_groups(parsed).collect()))


def line(number, user, text, **more):
    return json.dumps({"id": number, "created_at": "Mon Mar 02 01:00:00 +0000 2020", "text": text, "retweet_count": 0,
                       "user": {"id": user, "screen_name": "x"}, "entities": {"hashtags": []}} | more)


def plain_groups(tweets):
    sets = {i: set(t.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")) - {""} for i, _, t in tweets}
    sets = {i: words for i, words in sets.items() if words}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    out = []
    for i, g in group.items():
        members = [(j, u) for j, u, _ in tweets if group.get(j) == g]
        if len({u for _, u in members}) > 1:
            out.append((i, g, len(members), len({u for _, u in members})))
    return sorted(out)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["the"] * 20 + ["W1", "é", "é"]
    tweets = []
    for i in range(400):
        if tweets and rng.random() < 0.6:
            text = rng.choice(tweets)[2].split()
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text)):][:1] = []
                text.insert(rng.randint(0, len(text)), rng.choice(words))
            rng.shuffle(text)
        else:
            text = rng.choices(words, k=rng.randint(1, 25))
        tweets.append((i, rng.randint(1, 6), rng.choice([" ", "\n", "\t ", "\r"]).join(text)))
    expected = plain_groups(tweets)
    assert len(expected) > 100
    assert groups_of(spark, [line(*t) for t in tweets]) == expected


def test_sets_that_share_one_rare_word_are_told_apart(spark):
    sets = [(f"{i}", ["rare", *(f"w{i}-{j}" for j in range(12))]) for i in range(60)]
    sets.append(("copy", [*sets[0][1][:-1], "other"]))
    found = likely_pairs(spark.createDataFrame(sets, "id string, words array<string>"), RoundStore(spark, "test"), 80).collect()
    assert ("0", "copy") in {tuple(sorted(pair)) for pair in found}
    assert len(found) < 20  # of 1,830 pairs


def test_retweets_first_records_and_blank_texts(spark):
    lines = [
        line(5, 1, "buy this now or never ok"), line(5, 1, "another text by a later record"), line(6, 2, "never or now buy this ok"),
        line(7, 3, "buy this now or never ok", retweeted_status={"id": 5}), line(8, 4, " \t"), line(9, 5, ""),
        line(10, 1, "same author twice"), line(11, 1, "twice same author"), "",
    ]
    assert groups_of(spark, lines) == [(5, 5, 2, 2), (6, 5, 2, 2)]
    assert groups_of(spark, [""]) == []
