import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm.token_alignment import Chunk, align_documents, common_ends, pair_aligner

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_common_ends():
    rng = random.Random(1)
    for _ in range(2000):
        a, b = (sorted(rng.sample(range(1, 30), rng.randint(0, 20))) + [30] for _ in range(2))
        assert common_ends(a, b) == [(a.index(x), b.index(x)) for x in a if x in b]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]  # shown as themselves, all other bytes from U+0100 on
    shown = {chr(b): b for b in letters} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in letters)}
    return first, shown, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain_alignment(texts, tokenizers):
    """The same result from whole texts, comparing every a token with every b token near it."""
    first, shown, second = tokenizers
    aligned, totals = [], Counter()
    for t in texts:
        a = b = []
        if t:
            a_ids, b_ids = first.encode(" " + t, add_special_tokens=False).ids, second.encode(t)
            a_bytes = [bytes(shown[c] for c in first.id_to_token(i)) for i in a_ids]
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                       for i in b_ids for p in [second.id_to_piece(i)]]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + t).encode():
                a, b = (list(zip(ids, accumulate(map(len, parts), initial=0), accumulate(map(len, parts))))
                        for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)))
        links, j = [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts)) if len(a) < 5000 else None
        totals.update(links)
        aligned.append((len(a), len(b), len(cuts), links, groups))
    highest = {}
    for (_, b), n in totals.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(n_a, n_b, cuts, len(links), sum(totals[x] == highest[x[1]] for x in links), sum(totals[x] for x in links), groups)
            for n_a, n_b, cuts, links, groups in aligned]


MIXED = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "é", "漢字", "😀", ".", "'s", "123", "\x1c", "\xa0", "\0", "<|endoftext|>", "▁", "_"]


@pytest.mark.parametrize("max_links", [1_000_000, 50])
def test_equals_the_plain_alignment(spark, tokenizers, max_links):
    rng = random.Random(2)
    texts = (ODD_TEXTS + ["lost ▁ mark", text(1, 400), text(1, 400), text(2, 30, "eimnrst")]
             + ["".join(rng.choices(MIXED, k=rng.randint(1, 25))) for _ in range(400)])
    docs = clashing(spark, list(enumerate(texts)), "doc_id long, text string")
    found = align_documents(docs.repartition(3), *FILES, max_links=max_links).sort("doc_id").collect()
    for row, t, expected in zip(found, texts, plain_alignment(texts, tokenizers), strict=True):
        assert tuple(row)[1:7] == expected[:6], t and t[:80]
        assert expected[6] in (row["groups"], None), t


def test_summing_up_a_chunk_takes_no_more_room_than_its_texts_did():
    rng = random.Random(3)
    first, chunk = (Chunk(pair_aligner(*FILES), 10**9) for _ in range(2))
    first.add("what the first call loads does not count")
    first.summary()
    tracemalloc.start()
    try:
        for _ in range(100):
            chunk.add(" ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(200)))
        held, _ = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        summary = chunk.summary()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(summary["lengths"]) == 4 * 100
    assert peak < 1.01 * held, (peak, held)


def test_columns_kept_in_place_of_the_groups(spark):
    docs = spark.createDataFrame([(1, "two words"), (None, None)], "doc_id int, text string")
    found = align_documents(docs, *FILES, size=F.length("groups"), first=F.substring("groups", 1, 1))
    assert found.columns[-2:] == ["size", "first"] and found.schema["doc_id"].dataType.simpleString() == "int"
    assert {r["doc_id"]: r["size"] > 0 for r in found.collect()} == {1: True, None: False}


def test_empty_table(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
