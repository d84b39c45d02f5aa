"""Group documents that are copies of one another, exact or with small edits.

Candidates come from Order MinHash (Marcais et al., "Locality-sensitive hashing
for the edit distance", 2019). Each hash function picks the two runs of three
words with the least hashes and keeps them in the order of the text; runs that
occur again are told from the first. Two texts agree on such a pair more often
the fewer edits turn one into the other. A banded alignment of the words of
texts that agree somewhere decides.

Exact copies are collapsed first. Texts that have a pair of runs in common form
a group. Each text is compared with one other to begin with: of the first texts
of its groups, the one that it meets most often. What is found similar is one
class from there on, and texts of one class need no further link. All other
pairs of a group are still compared, whatever its size. Small groups are listed
pair by pair. Large ones, which stem from templates and common passages, are cut
into blocks, and a task compares two blocks: it leaves out pairs whose words
alone rule a match out, and those that its own links have joined by then.

Links join into classes as connected components.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.common import spare_name
from tweetlake.operators.graph import connected_components
from tweetlake.session import RoundStore

#: Words per run. A text with a fifth of its words edited at random places keeps half of its three-word runs.
RUN = 3
#: Hash functions. Of two texts of 50 words or more with 19% of the words edited, over 99% agree on a pair of runs.
HASHES = 48
#: Texts of a group up to which its pairs are listed one by one.
SMALL_GROUP = 16
#: Words that a block of a large group holds, about.
BLOCK_WORDS = 1 << 20
#: Texts in large groups that a task takes, as long as the shuffle partitions suffice.
MEMBERS_PER_TASK = 500

#: The greatest number of words that a text's tag can hold.
LONGEST = (1 << 20) - 1
#: Rows up to which the tags or keys of texts are sent to every executor, so that the texts need no shuffle.
MAX_BROADCAST = 1_000_000
#: Pairs of texts that a task aligns, as long as the shuffle partitions suffice.
PAIRS_PER_TASK = 1_000
#: Places of a word in a text beyond which the alignment keeps them as bits.
MANY = 64

NOT_WORD = re.compile(r"[\W_]+")

MIX = np.uint64(0xBF58476D1CE4E5B9)
STEP = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3  # odd, so it has an inverse modulo 2^64


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: An odd factor for each hash function.
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * STEP) | np.uint64(1)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    factors = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(size, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; case and punctuation do not count."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(f" {NOT_WORD.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    power, inverse = powers(1 << max(16, len(codes).bit_length()))
    blank = codes == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:len(codes)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(words: np.ndarray, run: int = RUN) -> np.ndarray:
    """A hash per run of ``run`` words (one run if there are fewer), the n-th of equal runs told from the first."""
    if not len(words):
        return words
    size = min(run, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = mixed(runs + STEP + words[i:len(words) - size + 1 + i])
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    number = np.arange(len(runs)) - np.searchsorted(ordered, ordered)
    if number.any():
        runs[order] += number.astype(np.uint64) * STEP
    return runs


def order_sketch(words: np.ndarray) -> np.ndarray:
    """For each hash function, a number for the two least runs in the order of the text."""
    runs = run_hashes(words)
    if len(runs) < 2:
        return runs
    pairs, at_once = [], max(1, (1 << 20) // len(runs))
    for start in range(0, HASHES, at_once):
        ranks = runs * FACTORS[start:start + at_once, None]
        rows = np.arange(len(ranks))
        least = ranks.argmin(axis=1)
        ranks[rows, least] = ~np.uint64(0)
        pairs.append(np.sort([least, ranks.argmin(axis=1)], axis=0))
    first, second = np.concatenate(pairs, axis=1)
    return mixed(mixed(runs[first] + FACTORS) + runs[second])


def edit_distance_within(a: list, b: list, limit: int) -> int | None:
    """The edit distance of two sequences, or None if it exceeds ``limit``.

    Only cells within ``limit`` of the diagonal are worked out, all of a
    column at once as the bits of one number (Hyyro, "A Bit-Vector Algorithm
    for Computing Levenshtein and Damerau Edit Distances", 2003). Bit i of
    column j stands for row j + i - limit.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return None
    band = (1 << (2 * limit + 1)) - 1
    last = 1 << (distance + limit)  # the diagonal that ends in the last cell
    places: dict = {}
    for i, word in enumerate(a):
        places.setdefault(word, []).append(i + limit)
    for word, at in places.items():
        if len(at) > MANY:  # few words can have so many places that one number for all of them pays
            bits = bytearray(len(a) + limit + 8 >> 3)
            for i in at:
                bits[i >> 3] |= 1 << (i & 7)
            places[word] = int.from_bytes(bits, "little")
    rising, falling = band >> limit << limit, 0
    for j, word in enumerate(b):
        same = places.get(word, 0)
        if isinstance(same, list):
            same = sum(1 << (i - j) for i in same if 0 <= i - j <= 2 * limit)
        else:
            same = same >> j & band
        level = (((same & rising) + rising) ^ rising | same | falling) & band
        up = (falling | ~(level | rising)) & band
        down = level & rising
        rising = (down | ~(level >> 1 | up)) & band
        falling = level >> 1 & up
        if not level & last:
            distance += 1
            if distance > limit:
                return None
    return distance


def similar(a: list, b: list, min_similarity: float) -> bool:
    """True if at most a share of 1 - ``min_similarity`` of the longer text's words must be edited."""
    limit = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    for _ in range(2):  # a common end costs no edit, nor does a common beginning
        same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
        a, b = a[:len(a) - same][::-1], b[:len(b) - same][::-1]
    for band in (16, 128):  # close copies need a narrow band only
        if band < limit and edit_distance_within(a, b, band) is not None:
            return True
    return edit_distance_within(a, b, limit) is not None


def told_by_anchors(a: np.ndarray, b: np.ndarray, min_similarity: float) -> bool | None:
    """``similar`` as far as two texts' pairs of neighbouring words tell, else None.

    An edit changes at most two such pairs, so a distance of d leaves all but
    2 d of them. Those that both texts have in the same order line the texts
    up, and what lies between two of them needs no more edits than its longer side.
    """
    longer = max(len(a), len(b)) + 1
    limit = int((1 - min_similarity) * longer + 1e-9)
    order = np.argsort(b)
    places = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)] if len(b) else order
    at_a = np.flatnonzero(b[places] == a) if len(b) else order
    if len(at_a) < longer - 1 - 2 * limit:
        return False
    at_b = places[at_a]
    for rising in (lambda: at_b >= np.maximum.accumulate(at_b), lambda: longest_rising(at_b.tolist())):
        kept = rising()
        steps = [np.diff(at[kept], prepend=-2, append=len(pairs) + 1) for at, pairs in ((at_a, a), (at_b, b))]
        # A pair covers two words, so a step of two leaves none between.
        if (np.maximum(*steps) - np.minimum(np.minimum(*steps), 2)).sum() <= limit:
            return True
    return None


def longest_rising(numbers: list[int]) -> list[int]:
    """Positions of a longest rising selection of different numbers, in order."""
    ends, at, before = [], [], []
    for i, number in enumerate(numbers):
        k = bisect_left(ends, number)
        ends[k:k + 1], at[k:k + 1] = [number], [i]
        before.append(at[k - 1] if k else -1)
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def sketches_of(text: Column) -> Column:
    """``(words, body, keys)`` of a text column: the number of words, 16 bits of each word's hash, and ``order_sketch``.

    Of 65,536 different words, ``body`` takes one for another.
    """
    @F.pandas_udf("words int, body binary, keys array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:  # one by one, as the hashes of a batch take more memory than its texts
            words = word_hashes(t)
            found.append((len(words), words.astype(np.uint16).tobytes(), order_sketch(words).view(np.int64)))
        words, bodies, keys = zip(*found) if found else ((), (), ())
        return pd.DataFrame({"words": pd.Series(words, dtype="int32"), "body": pd.Series(bodies, dtype=object),
                             "keys": pd.Series(keys, dtype=object)})

    return sketch(text)


def similar_bodies(min_similarity: float, kept: int = 256):
    """``similar`` as a function of two bodies, as from ``sketches_of``; it keeps what it works out of the last ``kept``."""
    neighbours = lru_cache(maxsize=kept)(lambda raw: run_hashes(np.frombuffer(raw, dtype=np.uint16).astype(np.uint64), 2))

    def check(x: bytes, y: bytes) -> bool:
        told = told_by_anchors(neighbours(x), neighbours(y), min_similarity)
        return similar(*[np.frombuffer(raw, dtype=np.uint16).tolist() for raw in (x, y)], min_similarity) if told is None else told

    return check


def similar_words(left: Column, right: Column, min_similarity: float) -> Column:
    """``similar`` over two columns of bodies, as from ``sketches_of``."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(list(map(similar_bodies(min_similarity), a, b)), dtype=bool)

    return check(left, right)


def word_bits(bodies: list[bytes]) -> np.ndarray:
    """A row of bits per body, one set for each word; the n-th of equal words has its own.

    Bits that one row has and another lacks are at most the words to edit.
    """
    width = 1 << max(6, (8 * sum(map(len, bodies)) // (2 * len(bodies))).bit_length())
    bits = np.zeros((len(bodies), width), dtype=bool)
    for row, raw in zip(bits, bodies):
        row[mixed(run_hashes(np.frombuffer(raw, dtype=np.uint16).astype(np.uint64), 1)) % np.uint64(width)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class Overlap:
    """Counts how many elements two of several arrays have in common; no array is empty or has one twice."""

    def __init__(self, arrays: list[np.ndarray]):
        numbers, found = pd.factorize(np.concatenate(arrays))
        self.sizes = np.array([len(a) for a in arrays])
        self.numbers = np.split(numbers.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(found), dtype=bool)

    def count(self, i: int, others: np.ndarray, places: int | None = None) -> np.ndarray:
        """For each of ``others``, how many of the first ``places`` elements of array ``i`` it has."""
        own, sizes = self.numbers[i][:places], self.sizes[others]
        self.marks[own] = True
        found = np.add.reduceat(self.marks[np.concatenate([self.numbers[j] for j in others])], np.cumsum(sizes) - sizes, dtype=np.int32)
        self.marks[own] = False
        return found


def links_between(texts: pd.DataFrame, min_similarity: float) -> list[tuple[int, int]]:
    """Positions of similar texts of different classes, as many as join all that such pairs can join.

    ``texts`` has ``text``, ``body``, ``class`` and ``part``, and the two
    parts, ``low`` and ``high``, of the group ``key`` to compare. ``keys`` are
    all large groups of a text, in order. A pair that meets in several is left
    to one of them, which its tags choose.
    """
    sizes = texts["body"].map(len).to_numpy() // 2
    order = np.argsort(sizes, kind="stable")
    sizes, bodies = sizes[order], texts["body"].to_numpy()[order]
    classes, parts = pd.factorize(texts["class"])[0][order], texts["part"].to_numpy()[order]
    across = texts["low"].iloc[0] != texts["high"].iloc[0]
    check, links = similar_bodies(min_similarity, len(bodies)), []
    bits = np.ascontiguousarray(word_bits(list(bodies)).T)
    ones = np.bitwise_count(bits).sum(axis=0, dtype=np.int32)
    # Equal bits can stand for different words, so what they leave is counted exactly: words, then pairs of neighbours.
    runs = [Overlap([run_hashes(np.frombuffer(raw, dtype=np.uint16).astype(np.uint64), run) for raw in bodies]) for run in (1, 2)]
    keys, tags = [np.asarray(k) for k in texts["keys"].to_numpy()[order]], texts["text"].to_numpy()[order].astype(np.uint64)
    before, groups = [int(np.searchsorted(k, texts["key"].iloc[0])) for k in keys], Overlap(keys)
    for i, size in enumerate(sizes):  # with the texts before it, which are no longer
        limit = int((1 - min_similarity) * size + 1e-9)
        start = np.searchsorted(sizes, size - limit)
        shared = np.bitwise_count(bits[:, start:i] & bits[:, i:i + 1]).sum(axis=0, dtype=np.int32)
        near = start + np.flatnonzero((np.maximum(ones[start:i], ones[i]) - shared <= limit) & (classes[start:i] != classes[i])
                                      & ((parts[start:i] != parts[i]) | (not across)))
        if len(near):
            turn = mixed(tags[near] ^ tags[i]) % groups.count(i, near).astype(np.uint64)
            near = near[groups.count(i, near, before[i]) == turn]
        for run, overlap in enumerate(runs, 1):
            if len(near):
                near = near[np.maximum(overlap.sizes[near], overlap.sizes[i]) - overlap.count(i, near) <= run * limit]
        for j in near:
            if classes[i] != classes[j] and check(bodies[i], bodies[j]):
                links.append((int(order[i]), int(order[j])))
                classes[classes == classes[j]] = classes[i]
    return links


def sent_if_few(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, sent to every executor in joins if ``count`` allows it; else both sides of a join are shuffled."""
    return F.broadcast(rows) if count <= MAX_BROADCAST else rows


def pairs_within(groups: DataFrame) -> DataFrame:
    """``(a, b)``: the pairs of texts of small groups that are of different classes.

    ``groups`` has ``key``, ``text`` and ``class``.
    """
    members = groups.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("text", "class"))).alias("texts")).select("texts").distinct()
    others = F.filter(F.slice("texts", F.col("at") + 2, SMALL_GROUP), lambda y: y["class"] != F.col("x.class"))
    return (members.select(F.posexplode("texts").alias("at", "x"), "texts")
            .select(F.col("x.text").alias("a"), F.explode(others["text"]).alias("b")))


def links_within(groups: DataFrame, sketches: DataFrame, members: int, texts: int, min_similarity: float) -> DataFrame:
    """``(src_digest, dst_digest)``: links between the classes of large groups, found block by block.

    ``groups`` has ``key``, ``text`` and ``class``, in ``members`` rows of about ``texts`` different texts.
    """
    words = F.col("text").bitwiseAND(F.lit(LONGEST))
    blocks = groups.groupBy("key").agg(F.ceil(F.sum(words) / BLOCK_WORDS).cast("int").alias("blocks"))
    bodies = (sketches.select(F.col("text_tag").alias("text"), "digest", "body")
              .join(sent_if_few(groups.select("text").distinct(), texts), "text")
              .groupBy("text", "digest").agg(F.first("body").alias("body"))
              .join(groups.groupBy("text").agg(F.sort_array(F.collect_set("key")).alias("keys")), "text"))
    spread = groups.join(blocks, "key").withColumn("part", F.pmod(F.xxhash64("text"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = min(1 + members // MEMBERS_PER_TASK, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = spread.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "part", "text", "class").join(bodies, "text").repartition(tasks, "key", "low", "high")

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        digests = texts["digest"].to_numpy()
        return pd.DataFrame([(digests[i], digests[j]) for i, j in links_between(texts, min_similarity)],
                            columns=["src_digest", "dst_digest"], dtype=object)

    return both.groupBy("key", "low", "high").applyInPandas(compare, "src_digest string, dst_digest string")


def grouped(keyed: DataFrame, store: RoundStore, name: str) -> DataFrame:
    """Texts with the size and the first text of each group that shares a key."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("text").alias("least"))
    return store.write(keyed.join(sizes.filter("n > 1"), "key"), name)[0]


def aligned_pairs(pairs: DataFrame, sketches: DataFrame, store: RoundStore, min_similarity: float, name: str) -> DataFrame:
    """``(src, dst, src_digest, dst_digest)``: pairs whose words the alignment found similar; ``src`` is the greater tag.

    Pairs that differ too much in length are left out first.
    """
    sizes = [F.col(side).bitwiseAND(F.lit(LONGEST)) for side in ("a", "b")]
    longer, shorter = F.greatest(*sizes), F.least(*sizes)
    pairs, stats = store.write(
        pairs.filter((F.col("a") != F.col("b")) & ((longer - shorter <= (1 - min_similarity) * longer + 1e-9) | (longer == LONGEST)))
        .select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct(), "pairs",
        [F.count(F.lit(1)).alias("n")])
    wanted = sent_if_few(pairs.select(F.explode(F.array("src", "dst")).alias("tag")).distinct(), stats["n"])
    bodies, _ = store.write(
        sketches.select(F.col("text_tag").alias("tag"), "digest", "body").join(wanted, "tag")
        .groupBy("tag", "digest").agg(F.first("body").alias("body")), "texts")
    sides = [bodies.select(F.col("tag").alias(side), F.col("digest").alias(f"{side}_digest"), F.col("body").alias(f"{side}_body"))
             for side in ("src", "dst")]
    # Few bytes can take long to align, so the number of pairs sets the tasks, not their size.
    tasks = min(1 + stats["n"] // PAIRS_PER_TASK, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Left joins, so that if one side is broadcast it is the texts and the pairs stay spread.
    spread = pairs.repartition(tasks, "src", "dst").sortWithinPartitions("dst", "src")
    both = spread.join(sides[0], "src", "left").join(sides[1], "dst", "left")
    links, _ = store.write(both.filter(similar_words(F.col("src_body"), F.col("dst_body"), min_similarity))
                           .select("src", "dst", "src_digest", "dst_digest"), name)
    store.drop("pairs", "texts")
    return links


def text_tag(digest: str, words: str) -> Column:
    """A number for a text that ends with its number of words, up to ``LONGEST``."""
    return F.shiftleft(F.xxhash64(digest), LONGEST.bit_length()).bitwiseOR(F.least(words, F.lit(LONGEST)).cast("long"))


def text_links(sketches: DataFrame, store: RoundStore, min_similarity: float) -> DataFrame:
    """``(src, dst)``: digests of different texts that the alignment found similar.

    Texts that other links join may lack a link of their own.
    """
    texts = (sketches.filter(F.size("keys") > 0).groupBy("digest").agg(F.first("text_tag").alias("text"), F.first("keys").alias("keys"))
             .drop("digest"))
    groups = grouped(texts.select("text", F.explode("keys").alias("key")).distinct(), store, "groups")
    met = groups.filter("text != least").groupBy("text", "least").agg(F.count(F.lit(1)).alias("times"))
    firsts = aligned_pairs(met.groupBy(F.col("text").alias("a")).agg(F.max_by("least", F.struct("times", "least")).alias("b")),
                           sketches, store, min_similarity, "firsts")
    classes, _ = store.write(connected_components(firsts.select(F.explode(F.array("src", "dst")).alias("vertex")), firsts), "first-classes")
    marked = groups.join(classes.withColumnRenamed("vertex", "text"), "text", "left").select(
        "key", "text", "n", F.coalesce("component", "text").alias("class"))
    several = marked.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high").select("key")
    large = F.col("n") > SMALL_GROUP
    rest, stats = store.write(marked.join(several, "key"), "rest", [
        F.count_if(large).alias("large"), F.approx_count_distinct(F.when(large, F.col("text"))).alias("texts")])
    store.drop("groups", "first-classes")
    links = [firsts, aligned_pairs(pairs_within(rest.filter(~large)), sketches, store, min_similarity, "links")]
    if stats["large"]:
        links.append(store.write(links_within(rest.filter(large), sketches, stats["large"], stats["texts"], min_similarity), "large-links")[0])
    store.drop("rest")
    src, dst = F.col("src_digest").alias("src"), F.col("dst_digest").alias("dst")
    return reduce(DataFrame.unionByName, [part.select(src, dst) for part in links])


def duplicate_classes(docs: DataFrame, store: RoundStore, min_similarity: float) -> DataFrame:
    """``(doc_id, digest, class)``; the class of a null text is null."""
    sketches, _ = store.write(
        docs.select("doc_id", F.md5("text").alias("digest"), sketches_of(docs["text"]).alias("sketch"))
        .select("doc_id", "digest", text_tag("digest", "sketch.words").alias("text_tag"), "sketch.body", "sketch.keys"), "sketches")
    ids, _ = store.write(sketches.select("doc_id", "digest"), "ids")
    links = text_links(sketches, store, min_similarity)
    store.drop("sketches")
    linked = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    classes, _ = store.write(connected_components(linked, links), "classes")
    return ids.join(classes.select(F.col("vertex").alias("digest"), "component"), "digest", "left").select(
        "doc_id", "digest", F.coalesce("component", "digest").alias("class"))


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, class_size)``: one row per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``class_id`` is the least ``doc_id`` of the document's class and
    ``class_size`` its number of documents. Two texts are linked when their
    words, without case and punctuation, have an edit similarity of at least
    ``min_similarity``. Equal texts share a class, empty ones too; a null text
    is a class of its own. Documents without an id have the class id of their
    class, which is null if none of it has one.
    """
    store = RoundStore(docs.sparkSession, "near-duplicates")
    rows, _ = store.write(duplicate_classes(docs, store, min_similarity), "rows")
    sizes, _ = store.write(rows.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "sizes")
    return rows.join(sizes, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), digest)


def drop_near_duplicates(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns: the one with the least id.

    Rows equal in id and text count as one document. Null texts all stay.
    """
    store = RoundStore(docs.sparkSession, "near-duplicates")
    rows, _ = store.write(duplicate_classes(docs, store, min_similarity).filter("class is not null")
                          .select("class", _row_key(F.col("doc_id"), F.col("digest")).alias("key"),
                                  F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest").alias("rank")),
                          "rows")
    first, _ = store.write(rows.groupBy("class").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
                           .filter("n > 1"), "first")
    marked = (rows.join(first, "class").groupBy("key")
              .agg(F.min(F.col("rank") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("copies")))
    dropped, stats = store.write(marked.filter("not stays or copies > 1"), "dropped",
                                 [F.count_if("stays").alias("repeated"), F.count(F.lit(1)).alias("n")])
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, _row_key(docs["doc_id"], F.md5(docs["text"])))
    null_text = docs["text"].isNull()
    kept = keyed.filter(~null_text).join(sent_if_few(dropped.select(F.col("key").alias(key)), stats["n"]), key, "left_anti")
    if stats["repeated"]:  # rows equal in id and text, of which one stays
        again = keyed.filter(~null_text).join(dropped.filter("stays").select(F.col("key").alias(key)), key, "left_semi")
        kept = kept.unionByName(again.dropDuplicates([key]))
    return kept.unionByName(keyed.filter(null_text)).select(*docs.columns)
