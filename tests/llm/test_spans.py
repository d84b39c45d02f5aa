"""Personal data and secrets, checked against their patterns run as they stand."""

import os
import random
import re
import time

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm.common import rank_encoding
from tweetlake.llm.personal_data import find_personal_data, known_formats, passes_luhn
from tweetlake.llm.secret_scan import find_secrets, known_forms, mask_secrets, mask_text, scan_text

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Made-up personal data and credentials for the tests.
PERSONAL = ["a.b+c@mail.example.com", "@x.y", "a@b", "..@a-b.c.d_e@f.gh", "x@y.z@w.v", "10.0.0.1", "1.2.3.4.5.6.7.8",
            "256.1.1.1", "0300.0010.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "4111  1111",
            "+1 (988) 555-2485", "+44 20 7946 0000 123456", "++1234567", "+12", "5", "é@b.cd", "٣.٣.٣.٣"]
SECRETS = ["password=hunter22", 'API_KEY: "abc.def/123="', "token = x", "secret:=abcdefg", "apikey'  :  'zzzzzz9'", "ſecret=abcdefgh",
           "AKIA" + "Q7" * 8, "AKIA12", "deadbeef" * 3, "deadbee" * 3, "0123456789abcdef0123456789ABCDEF", "tokentoken=abcdef"]


def mixed(rng, parts):
    return "".join(rng.choice([p, p, " ", ", ", "\n", "word ", "é", "=", "."]) for p in rng.choices(parts, k=12))


def plain_personal(t):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, t):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def plain_secrets(t):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return ([("assign", *m.span()) for m in re.finditer(assign, t, re.ASCII) if len(m[2]) >= 6]
            + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
            + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24])


def test_known_formats_equal_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(4000):
        t = mixed(rng, PERSONAL)
        assert known_formats(t) == plain_personal(t), t
        t = mixed(rng, SECRETS)
        assert known_forms(t) == plain_secrets(t), t


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_context_finds_unusual_formats(spark):
    # Made-up calls and letters: numbers follow "call me", addresses follow "write to".
    rng = random.Random(4)
    rows = [(i, f"{text(i, 20)} please call me +1 (555) 010-{1000 + i} or write to u{i}@example.org today") for i in range(60)]
    rows += [(100 + i, f"please call me 555 01{i}77 soon, or write to ann{i} (at) example.org now") for i in range(5)]
    rows += [(200, "we sold about 555 0199 pieces"), (201, None), (202, "")]
    found = {r["doc_id"]: r for r in find_personal_data(clashing(spark, rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for i in range(5):
        t = dict(rows)[100 + i]
        assert found[100 + i]["base"] == []
        assert [(s["kind"], t[s["start"]:s["end"]]) for s in found[100 + i]["spans"]] == [
            ("email", f"ann{i} (at) example.org"), ("phone", f"555 01{i}77")]
    for i in (200, 201, 202):
        assert found[i]["base"] == found[i]["spans"] == []
    assert all(len(found[i]["base"]) == 2 and found[i]["spans"] == found[i]["base"] for i in range(60))


def test_odd_texts_and_repeated_rows(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(0, "a@b.cd")] * 2 + [(None, "a@b.cd")]
    docs = clashing(spark, rows, "doc_id long, text string")
    assert find_personal_data(docs).count() == len(rows)
    assert sum(len(r["base"]) for r in find_personal_data(docs).collect()) == 3
    secrets = docs.select("doc_id", find_secrets(docs["text"], RANKS).alias("s")).collect()
    assert len(secrets) == len(rows) and sum(len(r["s"]) for r in secrets) == 1  # the run of 50,000 nines
    assert find_personal_data(docs.limit(0)).count() == 0


def test_random_strings_are_told_from_words_and_digests():
    rng = random.Random(7)
    encoding = rank_encoding(RANKS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    values = ["".join(rng.choices(letters, k=32)) for _ in range(200)]
    hits = sum(bool(scan_text(f"use {v} here", encoding, 2.0)) for v in values)
    assert hits >= 190
    for clean in ("internationalization_settings_2024", "https://example.org/a-long-path/with-many-parts/2020/03",
                  "123e4567-e89b-12d3-a456-426614174000", "D41D8CD98F00B204E9800998ECF8427E", "sha256-" + values[0],
                  "thandtionandorinnerweretheatingwhen", "1234567890123456789012345"):
        assert [s for s in scan_text(clean, encoding, 2.0) if s["kind"] == "random"] == [], clean


def test_words_joined_to_a_random_string_do_not_hide_it():
    # Made-up keys, some with the marks of base64.
    rng = random.Random(8)
    encoding = rank_encoding(RANKS)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for before, after in (("https://example.com/account/settings/download/", ""), ("production_database_key_", ""),
                          ("/files/", "/download/latest/version/of/the/document"), ("deadbeef" * 3 + "/", "")):
        hits = 0
        for i in range(200):
            value = "".join(rng.choices(letters, k=24)) + ("/" + "".join(rng.choices(letters, k=16))) * (i % 2)
            t = f"see {before}{value}{after} now"
            at = t.index(value)
            hits += any(s["kind"] == "random" and s["start"] <= at and at + 24 <= s["end"] for s in scan_text(t, encoding, 2.0))
        assert hits >= 190, before
    for clean in ("/orders/items/123e4567-e89b-12d3-a456-426614174000/details", "/downloads/files/sha256-" + "aB3dE6gH9k" * 4,
                  "/commits/history/D41D8CD98F00B204E9800998ECF8427E/changes"):
        assert scan_text(clean, encoding, 2.0) == [], clean


def test_masking(spark):
    spans = [{"start": 2, "end": 5}, {"start": 4, "end": 7}, {"start": 8, "end": 9}]
    assert mask_text("ab34567-x0", spans, "*") == "ab*-*0"
    rows = [(1, "my password=hunter22 ok"), (2, None), (3, "clean é text")]
    df = spark.createDataFrame(rows, "id int, text string")
    assert {r[0]: r[1] for r in df.select("id", mask_secrets(df["text"], RANKS)).collect()} == {
        1: "my [secret] ok", 2: None, 3: "clean é text"}


def test_long_groups_of_digits_are_scanned_at_once():
    encoding = rank_encoding(RANKS)
    start = time.perf_counter()
    scan_text("1234-" * 20_000 + "aB1", encoding, 2.0)
    assert time.perf_counter() - start < 5
