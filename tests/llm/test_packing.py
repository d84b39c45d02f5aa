import math
import os
import struct

from tests.llm.texts import ODD_TEXTS, clashing, text
from tweetlake.llm.common import rank_encoding, token_ids
from tweetlake.llm.packing import best_fit, cut, merge_underfull, pack_documents
from tweetlake.session import RoundStore

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def reference_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_the_vocabulary_file():
    texts = [t[:3000] for t in ODD_TEXTS if t] + ["it's  we'll\n\n x ", "<|endoftext|>", "one <|endoftext|> two<|endoftext|>\n", "<|endoftext|", "½ ² ٣ _a_ 'S", text(1, 500), "a\r\n b\t\tc \n"]
    assert [token_ids(rank_encoding(RANKS), t) for t in texts] == reference_ids(texts)


def test_best_fit_fills_the_fullest_bin_with_room():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit([], 10) == []


def test_only_long_documents_are_cut():
    assert cut(1024, 1024) == [(0, 1024)] and cut(1, 1024) == [(0, 1)]
    assert cut(2100, 1024) == [(0, 52), (52, 1024), (1076, 1024)] and cut(2048, 1024) == [(0, 1024), (1024, 1024)]


def check_sequences(pieces, capacity):
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return by_sequence


def test_round_trip_and_fill(spark):
    texts = ODD_TEXTS + ["a <|endoftext|> b"] + [text(i, 1 + 37 * i % 900) for i in range(400)]
    docs = clashing(spark, list(enumerate(texts)), "doc_id long, text string").repartition(7)
    pieces = pack_documents(docs, RANKS, 2, capacity=256).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own) and 4 * p["length"] == len(p["ids"])
        own += struct.unpack(f"<{p['length']}I", p["ids"])
    encoding = rank_encoding(RANKS)
    assert ids == {i: [*token_ids(encoding, t or ""), 2] for i, t in enumerate(texts)}
    sequences = check_sequences(pieces, 256)
    assert len(sequences) <= 1.01 * math.ceil(sum(map(len, ids.values())) / 256) + 1


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (None, None)], "doc_id int, text string")
    pieces = pack_documents(docs, RANKS, 2).collect()
    assert len(pieces) == 4 and len(check_sequences(pieces, 1024)) == 1
    assert pack_documents(docs.limit(0), RANKS, 2).count() == 0


def test_merging_over_several_levels(spark):
    fills = [(i, 1 + i * 7919 % 1000) for i in range(3000)]
    store = RoundStore(spark, "test")
    placed = merge_underfull(spark.createDataFrame(fills, "bin long, fill int"), store, len(fills), 1024, group_size=300).collect()
    assert sorted(p["bin"] for p in placed) == list(range(3000))
    by_bin = dict(fills)
    sequences = check_sequences([{"sequence_id": p["sequence"], "offset": p["base"], "length": by_bin[p["bin"]]} for p in placed], 1024)
    assert len(sequences) <= 1.03 * sum(by_bin.values()) / 1024
