"""Align the tokens of two tokenizers over the same texts.

Places where a token of both vocabularies ends cut a text into groups: the
smallest stretches that each vocabulary covers with whole tokens. They are
found by divide and conquer. A common end near the middle splits a stretch in
two, bisection telling whether an end is common, and both halves are split
further; a stretch without a common end inside is a group.

Neither vocabulary joins a character to a space after it, so every such place
is a cut, and the text between two of them is tokenized and aligned once for
all its uses in a chunk of documents. A chunk's documents are kept as numbers
of those stretches.

Two tokens are linked wherever they cover a common byte. How often a pair is
linked in the whole corpus is summed per chunk first, then over all chunks, and
each chunk gets back the totals of the pairs it holds.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.llm.common import rank_encoding, release_memory
from tweetlake.session import RoundStore

#: Stretches of documents that end a chunk.
CHUNK_STRETCHES = 8_000_000
#: Characters of group texts handed on at once.
BATCH = 8_000_000
#: What a document's other columns take up, as characters.
ROW = 500

#: Between a character that is no white space and a space.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
SPACE_PAIR = re.compile(r"\s ")


def common_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions ``(i, j)`` of equal numbers in two rising lists that end with the same one."""
    found = [(len(a) - 1, len(b) - 1)]
    parts = [(0, len(a) - 1)]  # stretches of ``a`` that may hold more of them
    while parts:
        first, last = parts.pop()
        low = high = (first + last) // 2  # a[low:high] holds none
        while low > first or high < last:
            if high < last:
                at = bisect_left(b, a[high])
                if b[at] == a[high]:
                    found.append((high, at))
                    parts += [(first, low), (high + 1, last)]
                    break
                high += 1
            if low > first:
                at = bisect_left(b, a[low - 1])
                if b[at] == a[low - 1]:
                    found.append((low - 1, at))
                    parts += [(first, low - 1), (high, last)]
                    break
                low -= 1
    found.sort()
    return found


class PairAligner:
    """Token groups and links of single stretches of text."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece

        self.ranks = rank_encoding(ranks_path)
        self.rank_size = cache(lambda token: len(self.ranks.decode_single_token_bytes(token)))
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.mark = self.pieces.piece_to_id("▁")
        self.cut_at_spaces = not any(re.search("[^▁]▁", name) for name in names)

    def stretches(self, text: str) -> list[str]:
        """A text after a space, cut wherever a space follows a visible character."""
        spaced = " " + text
        if not self.cut_at_spaces:
            return [spaced]
        if SPACE_PAIR.search(spaced):
            return BEFORE_SPACE.split(spaced)
        return [" " + part for part in text.split(" ")]

    def align(self, stretch: str) -> tuple[int, int, int, str, list[int]] | None:
        """Tokens of each kind, groups, the groups as text, and linked pairs; None if bytes are lost.

        A linked pair is the first vocabulary's id times 2^32 plus the second's.
        """
        a = self.ranks.encode_ordinary(stretch)
        b = self.pieces.encode(stretch[1:]) if len(stretch) > 1 else [self.mark]
        parts = [self.piece_bytes[i] for i in b]
        if b"".join(parts) != stretch.encode():
            return None
        if len(a) == len(b) == 1:
            return 1, 1, 1, f"{a[0]}|{b[0]}", [a[0] << 32 | b[0]]
        a_ends = list(accumulate(map(self.rank_size, a)))
        b_ends = list(accumulate(map(len, parts)))
        groups, links, i, j = [], [], 0, 0
        for last_i, last_j in common_ends(a_ends, b_ends):
            if i == last_i and j == last_j:
                groups.append(f"{a[i]}|{b[j]}")
            else:
                groups.append(f"{','.join(map(str, a[i:last_i + 1]))}|{','.join(map(str, b[j:last_j + 1]))}")
            while True:
                links.append(a[i] << 32 | b[j])
                if i == last_i and j == last_j:
                    break
                if a_ends[i] < b_ends[j]:
                    i += 1
                else:
                    j += 1
            i, j = last_i + 1, last_j + 1
        return len(a), len(b), len(groups), ";".join(groups), links


@lru_cache(maxsize=1)
def pair_aligner(ranks_path: str, pieces_path: str) -> PairAligner:
    return PairAligner(ranks_path, pieces_path)


class Chunk:
    """Documents as numbers of distinct stretches, with the linked pairs of each stretch."""

    def __init__(self, aligner: PairAligner, max_links: int):
        self.aligner, self.max_links = aligner, max_links
        self.known: dict[str, int | None] = {}  # number of each stretch; None if bytes are lost
        self.groups: list[str] = []  # of each stretch, like the next four
        self.n_a, self.n_b, self.n_groups, self.sizes = (array("i") for _ in range(4))
        self.links = array("q")  # of all stretches in turn
        self.stretches, self.lengths = array("i"), array("i")  # of all documents in turn

    def number(self, stretch: str) -> int | None:
        """The number of a stretch not met before."""
        aligned = self.aligner.align(stretch)
        if aligned is None:
            return None
        n_a, n_b, n_groups, groups, links = aligned
        self.n_a.append(n_a)
        self.n_b.append(n_b)
        self.n_groups.append(n_groups)
        self.groups.append(groups)
        self.sizes.append(len(links))
        self.links.extend(links)
        return len(self.sizes) - 1

    def add(self, text: str | None) -> tuple[int, int, int, int, str]:
        """Tokens of each kind, groups, links and the groups as text."""
        found = []
        for stretch in self.aligner.stretches(text) if text else ():
            number = self.known.get(stretch, -1)
            if number == -1:
                number = self.known[stretch] = self.number(stretch)
            if number is None:  # the whole text counts as one without tokens
                found = []
                break
            found.append(number)
        self.lengths.append(len(found))
        self.stretches.extend(found)
        n_a, n_b, n_groups, n_links = (
            sum(map(of.__getitem__, found)) for of in (self.n_a, self.n_b, self.n_groups, self.sizes))
        return n_a, n_b, n_groups, n_links, ";".join(map(self.groups.__getitem__, found))

    def full(self) -> bool:
        return len(self.links) >= self.max_links or len(self.stretches) >= CHUNK_STRETCHES

    def summary(self) -> dict:
        """The distinct pairs, how often each is linked, and all that ``chunk_sums`` needs.

        No document can be added afterwards: the texts are dropped first, to make room.
        """
        self.known, self.groups = {}, []
        release_memory()
        links = np.frombuffer(self.links, dtype=np.int64)
        pairs = np.unique(links)
        numbers = np.searchsorted(pairs, links).astype(np.int32)
        uses = np.bincount(np.frombuffer(self.stretches, dtype=np.int32), minlength=len(self.sizes))
        times = np.bincount(numbers, weights=np.repeat(uses, np.frombuffer(self.sizes, dtype=np.int32)), minlength=len(pairs))
        return {"pairs": pairs, "times": times.astype(np.int64), "links": numbers.tobytes(),
                "sizes": self.sizes.tobytes(), "stretches": self.stretches.tobytes(), "lengths": self.lengths.tobytes()}


DOC = "n_a long, n_b long, n_groups long, n_links long, groups string"
SUMMARY = "pairs array<long>, times array<long>, links binary, sizes binary, stretches binary, lengths binary"


def _align_task(ranks_path: str, pieces_path: str, max_links: int):
    """One row per document (``at`` from 0 within its chunk) and one per chunk (``at`` null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = pair_aligner(ranks_path, pieces_path)
        number, chunk, rows, held, schema = TaskContext.get().partitionId() << 32, Chunk(aligner, max_links), [], 0, None
        for batch in batches:
            if schema is None:
                schema = pa.schema(
                    [("chunk", pa.int64()), ("at", pa.int32()), ("doc_id", batch.schema.field("doc_id").type)]
                    + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")] + [("groups", pa.string())]
                    + [(name, pa.list_(pa.int64())) for name in ("pairs", "times")]
                    + [(name, pa.binary()) for name in ("links", "sizes", "stretches", "lengths")])
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                at = len(chunk.lengths)
                counts = chunk.add(text.as_py())
                rows.append(dict(zip(schema.names, (number, at, doc_id.as_py(), *counts))))
                held += ROW + len(counts[-1])
                if held >= BATCH or chunk.full():
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
                if chunk.full():
                    yield pa.RecordBatch.from_pylist([{"chunk": number} | chunk.summary()], schema=schema)
                    number, chunk = number + 1, Chunk(aligner, max_links)
                    release_memory()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            del rows
        if len(chunk.lengths):
            yield pa.RecordBatch.from_pylist([{"chunk": number} | chunk.summary()], schema=schema)
        del chunk
        release_memory()

    return run


def chunk_sums(totals: np.ndarray, best: np.ndarray, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Per document of a chunk: the sum of ``totals`` over its links, and its links whose pair is ``best``."""
    def sums(values: np.ndarray, members: str, sizes: str) -> np.ndarray:
        values = values[np.frombuffer(row[members], dtype=np.int32)]
        running = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=running[1:])
        ends = np.cumsum(np.frombuffer(row[sizes], dtype=np.int32))
        return np.diff(running[np.concatenate([[0], ends])])

    return tuple(sums(sums(values, "links", "sizes"), "stretches", "lengths") for values in (totals, best.astype(np.int64)))


def _sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_buffer() for name in ("links", "sizes", "stretches", "lengths")}
            totals = batch.column("totals")[i].values
            sums, best = chunk_sums(totals.field("total").to_numpy(), totals.field("best").to_numpy(zero_copy_only=False), row)
            yield pa.RecordBatch.from_pydict({
                "chunk": np.full(len(sums), batch.column("chunk")[i].as_py()), "at": np.arange(len(sums), dtype=np.int32),
                "count_sum": sums, "n_best": best})


def align_documents(docs: DataFrame, ranks_path: str, pieces_path: str, max_links: int = 2_000_000,
                    **kept: Column) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``: one row per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``ranks_path`` names a tiktoken rank file (vocabulary a) and
    ``pieces_path`` a sentencepiece model (vocabulary b) that every executor
    can open. Both read the text after a space and take marks of special
    tokens as plain text. ``groups`` holds the ids of each group:
    ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts the pairs of an a and a b token
    that share a byte; ``count_sum`` adds up, over them, how often the corpus
    links the same two ids, and ``n_best`` counts those that the corpus links
    at least as often as any other pair with the same b id.

    Null and empty texts have no tokens, and neither have texts that a
    vocabulary does not give back byte by byte: their counts are 0 and
    ``groups`` is empty. Repeated documents count each.

    The texts of all groups are long; columns given in ``kept``, expressions
    over ``groups``, are stored and returned in its place. ``max_links``
    bounds the linked pairs that a task holds, apart from those of one text.
    """
    store = RoundStore(docs.sparkSession, "alignment")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kept = kept or {"groups": F.col("groups")}
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned, _ = store.write(
        docs.select("doc_id", "text").mapInArrow(
            _align_task(ranks_path, pieces_path, max_links), f"chunk long, at int, doc_id {id_type}, {DOC}, {SUMMARY}")
        .select("chunk", "at", *counts, *[column.alias(name) for name, column in kept.items()],
                "pairs", "times", "links", "sizes", "stretches", "lengths"), "aligned")
    chunks = aligned.filter("at is null")
    pairs = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("chunk", "x.pairs", "x.times")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total"))
    b_id = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))
    ranked = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(b_id)))
    returned = (pairs.select("chunk", "pairs").join(ranked, "pairs").groupBy("chunk")
                .agg(F.sort_array(F.collect_list(F.struct("pairs", "total", "best"))).alias("totals")))
    sums = (chunks.select("chunk", "links", "sizes", "stretches", "lengths").join(returned, "chunk")
            .mapInArrow(_sum_task, "chunk long, at int, count_sum long, n_best long"))
    none = F.lit(0).cast("long")  # a chunk without any tokens has no pairs
    return aligned.filter("at is not null").join(sums, ["chunk", "at"], "left").select(
        *counts, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), *kept)
