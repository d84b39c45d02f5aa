"""Language identification with one Bloom filter per language, read bit-sliced.

Every language has a Bloom filter of the letter sequences typical of it. The
filters are stored sideways: position p holds one bit per language, so a few
lookups, joined by a bitwise and, return all languages that contain a
sequence. A text's language is the one with the most sequences after the
filter's known share of false positives is taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZE = 4
HASHES = 3
CHUNK = 1 << 20

NOT_LETTERS = re.compile(r"[\W\d_]+")

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[p, w]``: languages 64w to 64w+63 whose filter has position p."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """The chance, per language, that a filter holds a sequence it was not given."""
        return np.array([np.mean((self.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** HASHES
                         for i in range(len(self.languages))])


def sequences(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``SIZE`` characters in the text's padded, lower-case words.

    Long texts come in parts that overlap, so no run is lost or repeated.
    """
    if not text:
        return
    letters = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    if not any(map(str.isalpha, letters)):
        return
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    for start in range(0, max(1, len(codes) - SIZE + 1), CHUNK):
        part = codes[start:start + CHUNK + SIZE - 1].astype(np.uint64)
        if len(part) < SIZE:
            part = np.pad(part, (0, SIZE - len(part)), constant_values=32)
        h = np.zeros(len(part) - SIZE + 1, dtype=np.uint64)
        for i in range(SIZE):
            h = (h + part[i:len(part) - SIZE + 1 + i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        yield h ^ (h >> np.uint64(32))


def positions(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The filter positions of each hash; ``size`` is a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return [((hashes + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64) for i in range(HASHES)]


def learn_filters(labelled: DataFrame, docs_per_language: int = 4000, size: int = 1 << 21,
                  min_share: float = 0.3) -> LanguageFilters:
    """Filters from ``labelled``, which has ``doc_id``, ``text`` and ``lang``.

    Rows without text or language are ignored. About ``docs_per_language``
    documents of each language are read, picked by a hash of their id, so
    the work of learning does not grow with the corpus, however many copies
    of one text it holds. A sequence enters a
    language's filter when it is at least ``min_share`` times as frequent
    there as in the language that uses it most; this keeps mislabelled
    documents and borrowed words from filling every filter. The filters have
    ``size`` positions, whatever the corpus.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_language = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    found = sorted((r["lang"], r["docs"]) for r in per_language.collect())  # one row per language
    languages = tuple(lang for lang, _ in found)
    masks = np.zeros((size, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    if not languages:
        return LanguageFilters(languages, masks)
    share = F.create_map(*[F.lit(x) for lang, n in found for x in (lang, min(1.0, docs_per_language / n))])
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, texts in batch.groupby("i")["text"]:
                parts = [part for text in texts for part in sequences(text)]
                if parts:
                    hashes, times = np.unique(np.concatenate(parts), return_counts=True)
                    yield pd.DataFrame({"h": hashes.view(np.int64), "i": i, "n": times})

    counts = (sample.select("text", number[F.col("lang")].alias("i"))
              .mapInPandas(count, "h long, i int, n long").groupBy("h", "i").agg(F.sum("n").alias("n")))
    totals = {r["i"]: r["n"] for r in counts.groupBy("i").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilters(languages, masks)
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    rates = counts.select("h", "i", (F.col("n") / total[F.col("i")]).alias("rate"))
    typical = (rates.groupBy("h").agg(F.max("rate").alias("most"), F.collect_list(F.struct("i", "rate")).alias("all"))
               .select("h", F.explode("all").alias("x"), "most")
               .filter(F.col("x.rate") >= min_share * F.col("most")).select("h", "x.i"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = positions(batch["h"].to_numpy().view(np.uint64), size)
            yield pd.DataFrame({"p": np.concatenate(at), "i": np.tile(batch["i"].to_numpy(), HASHES)})

    bits = (typical.mapInPandas(place, "p long, i int")
            .groupBy("p", F.floor(F.col("i") / 64).cast("int").alias("w"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i") % 64)).alias("mask")))
    table = bits.toPandas()  # at most `size` rows for each 64 languages
    masks[table["p"], table["w"]] = table["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return LanguageFilters(languages, masks)


def identify(text: str | None, filters: LanguageFilters, chance: np.ndarray) -> tuple[str, float]:
    """The language of a text and the share of its sequences that language has."""
    hits, n = np.zeros(len(filters.languages)), 0
    for hashes in sequences(text):
        n += len(hashes)
        at = positions(hashes, len(filters.masks))
        found = filters.masks[at[0]] & filters.masks[at[1]] & filters.masks[at[2]]
        for i in range(len(hits)):
            hits[i] += np.count_nonzero(found[:, i // 64] & np.uint64(1 << (i % 64)))
    if not n or not len(hits):
        return UNKNOWN, 0.0
    corrected = (hits - n * chance) / np.maximum(1 - chance, 1e-9)
    best = int(np.argmax(corrected))
    return filters.languages[best], float(np.clip(corrected[best] / n, 0.0, 1.0))


def language_of(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """``(lang, score)`` of a text column.

    ``und`` with score 0 where a text is null or has no letter, or nothing was
    learned. Ties go to the language first in alphabetical order. The filters
    are broadcast; their size is fixed when they are made.
    """
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chance = shared.value.false_positives()
        for batch in texts:
            yield pd.DataFrame([identify(t, shared.value, chance) for t in batch], columns=["lang", "score"])

    return predict(text)
