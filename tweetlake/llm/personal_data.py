"""Find personal data in texts: known formats, and identifiers found by context.

Emails, IP addresses, card numbers and phone numbers in their usual formats
are seeds. The two words before a seed ("call me", "reach us") are a lexical
pattern. Patterns and the values that follow them form a bipartite graph that
Spark scores in rounds: a pattern is as sure as the share of its distinct
values already known to be of one kind, and a value as sure as its surest
pattern. Values in unusual formats ("555 0101", "ann (at) example.org") that
follow trusted patterns are then reported as well. (Bootstrapping after Riloff
and Jones, "Learning Dictionaries for Information Extraction by Multi-Level
Bootstrapping", 1999.)
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.common import SPANS
from tweetlake.session import RoundStore

#: Kinds in the order of a text's spans.
KINDS = ("email", "ip", "card", "phone")

# Runs of digits are taken whole (possessive), so a text of digits alone is
# still scanned in linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may be an identifier in an unusual format: groups of digits, or an address with a spelt-out @.
UNUSUAL = re.compile(r"(?<!\S)(?:[(+]?[0-9][0-9().\x20-]{4,30}[0-9](?![^\s,;:!?.)])"
                     r"|[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
                     r"(?:\x20?(?:\.|\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z0-9-]{2,63})+)")
LEAD = re.compile(r"([^\W\d_]+)[^\w\n]+([^\W\d_]+)[^\w\n]*\Z")

SCAN = f"struct<spans:{SPANS},found:array<struct<kind:string,start:int,end:int,pattern:string,value:long>>>"


def passes_luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@``."""
    found, end = [], 0
    for domain in DOMAIN.finditer(text):
        start, at = domain.start(), domain.start()
        while start > end:  # widen the look-back until the mailbox starts inside it
            low = max(end, start - 64)
            m = MAILBOX.search(text, low, start)
            if not m:
                break
            start = m.start()
            if start > low:
                break
        if start < at:
            found.append((start, domain.end()))
            end = domain.end()
    return found


def known_formats(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def lead_words(text: str, start: int) -> str | None:
    """The two words before ``start`` in the same line, in lower case."""
    m = LEAD.search(text, max(0, start - 60), start)
    return f"{m[1]} {m[2]}".lower() if m else None


def scan_text(text: str | None) -> dict:
    """Spans in known formats, and every value with its lexical pattern."""
    if not text:
        return {"spans": [], "found": []}
    spans = known_formats(text)
    others = [(None, *m.span()) for m in UNUSUAL.finditer(text)]
    found = []
    for kind, start, end in [*spans, *(o for o in others if not any(s < o[2] and o[1] < e for _, s, e in spans))]:
        pattern = lead_words(text, start)
        if pattern:
            value = re.sub(r"[^0-9a-z@]", "", text[start:end].lower())
            found.append({"kind": kind, "start": start, "end": end, "pattern": pattern,
                          "value": int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)})
    return {"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans], "found": found}


def scanned_text(text: Column) -> Column:
    """``scan_text`` over a text column."""
    @F.pandas_udf(SCAN)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([scan_text(t) for t in batch], columns=["spans", "found"])

    return scan(text)


def trusted_patterns(seen: DataFrame, store: RoundStore, rounds: int = 3, min_values: int = 8,
                     min_score: float = 0.9) -> DataFrame:
    """``(pattern, kind, score)`` of the patterns that announce one kind.

    ``seen`` has ``pattern``, ``value`` and ``kind`` (null for unusual
    formats). Repeated pairs count once, so a passage copied into many
    documents supports a pattern no more than one document does. A pattern is
    scored when at least ``min_values`` distinct values of the kind follow it.
    """
    pairs, _ = store.write(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pairs")
    totals, _ = store.write(pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")), "totals")
    seeds = (pairs.filter("kind is not null").select("value", "kind", F.lit(1.0).alias("belief")).distinct())
    beliefs = seeds
    for _ in range(rounds):
        scores, _ = store.write(
            pairs.select("pattern", "value").join(beliefs, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("belief"), F.count(F.lit(1)).alias("support"))
            .filter(F.col("support") >= min_values).join(totals, "pattern")
            .select("pattern", "kind", (F.col("belief") / F.col("values")).alias("score"))
            .filter(F.col("score") >= 0.5), "scores")
        unseeded = pairs.filter("kind is null").select("pattern", "value").join(scores, "pattern")
        beliefs = seeds.unionByName(
            unseeded.groupBy("value", "kind").agg(F.max("score").alias("belief")))
    return scores.filter(F.col("score") >= min_score)


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, base, spans)``: one row per document.

    ``base`` holds the spans in known formats, ``spans`` also those found by
    context; each span is ``(kind, start, end)`` in code points, the end
    exclusive, ordered by kind (email, ip, card, phone), then start. ``docs``
    has ``doc_id`` and ``text``; other columns are ignored, null and empty
    texts have no spans, and repeated rows are reported each. The texts are
    read once; what follows works on spans alone.
    """
    store = RoundStore(docs.sparkSession, "personal-data")
    scanned, _ = store.write(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scanned_text(docs["text"]).alias("s"))
        .select("doc_id", "row", "s.spans", "s.found"), "spans")
    seen = scanned.select("row", F.explode("found").alias("x")).select("row", "x.*")
    trusted = trusted_patterns(seen.select("pattern", "value", "kind"), store, **options)
    more = (seen.filter("kind is null").drop("kind").join(trusted, "pattern")
            .groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
            .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])

    def ordered(spans):
        keyed = F.transform(spans, lambda s: F.struct(rank[s["kind"]].alias("order"), s["start"].alias("start"),
                                                      s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
    return scanned.join(more, "row", "left").select(
        "doc_id", ordered(F.col("spans")).alias("base"), ordered(every).alias("spans"))
