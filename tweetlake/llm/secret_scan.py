"""Find credentials in texts: known forms, and random strings of letters and digits.

Known forms are assignments such as ``password=...``, access key ids and long
runs of hexadecimal digits. Random strings without a known form are found by
token efficiency: a byte-pair vocabulary packs words and identifiers into few
tokens but needs about one token for every one or two characters of a random
string. Digests, UUIDs and plain identifiers also look irregular, so they are
excluded first. Strings of letters alone are not reported, since long words of
many languages pack as badly. Words joined to a random string, as in a path or a variable's
name, would hide it, so the parts between marks are tested by themselves too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tweetlake.llm.common import SPANS, rank_encoding, release_memory

#: Kinds in the order that sorts spans with equal starts.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs, hexadecimal digests of any case, and digests named by their algorithm.
KNOWN = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9A-Fa-f]+|(sha\d+|md5)[-_=].+", re.IGNORECASE)
#: Identifiers: words, each with at most one short number behind it, joined by marks. Numbers are taken whole,
#: since a number that could be split in two would double the ways to read every one after it.
IDENTIFIER = re.compile(r"[-+/_=]*([A-Z]?[a-z]{2,}|[A-Z]{2,}|[0-9]++)([0-9]{0,4}[-+/_=]+([A-Z]?[a-z]{2,}|[A-Z]{2,}|[0-9]++))*[0-9]{0,4}[-+/_=]*")

#: UUIDs and digests within a longer string.
KNOWN_PART = re.compile(r"(?<![0-9A-Za-z])(([0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}|[0-9A-F]{20,})(?![0-9A-Za-z])"
                        r"|(sha\d+|md5)[-_=][0-9A-Z+/]+=*)", re.ASCII | re.IGNORECASE)
PART = re.compile(r"[A-Za-z0-9]+")
SHORTEST = 20


def known_forms(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def is_random(value: str, encoding, max_chars_per_token: float) -> bool:
    """True for a string that mixes letters and digits and packs badly into tokens."""
    if KNOWN.fullmatch(value) or IDENTIFIER.fullmatch(value):
        return False
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    return len(value) <= max_chars_per_token * len(encoding.encode_ordinary(value))


def free_parts(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the spans in ``taken`` leave of a span."""
    for a, b in sorted(taken):
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def random_parts(text: str, start: int, end: int, encoding, max_chars_per_token: float) -> list[tuple[int, int]]:
    """Random strings between the digests of a span: all there is, else stretches without words, else single parts."""
    def found(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return [(a, b) for a, b in spans if b - a >= SHORTEST and is_random(text[a:b], encoding, max_chars_per_token)]

    random = []
    for a, b in free_parts(start, end, [m.span() for m in KNOWN_PART.finditer(text, start, end)]):
        if whole := found([(a, b)]):
            random += whole
            continue
        stretches: list[list[tuple[int, int]]] = [[]]
        for m in PART.finditer(text, a, b):
            if IDENTIFIER.fullmatch(m[0]):
                stretches.append([])
            else:
                stretches[-1].append(m.span())
        for parts in filter(None, stretches):
            random += found([(parts[0][0], parts[-1][1])]) or found(parts)
    return random


def scan_text(text: str | None, encoding, max_chars_per_token: float) -> list[dict]:
    """All spans by start, then kind; none for a null text."""
    if not text:
        return []
    found = known_forms(text)
    taken = [(start, end) for _, start, end in found]
    for m in CANDIDATE.finditer(text):
        near = [(start, end) for start, end in taken if start < m.end() and m.start() < end]
        for start, end in free_parts(*m.span(), near):
            found += [("random", *span) for span in random_parts(text, start, end, encoding, max_chars_per_token)]
    return [{"kind": kind, "start": start, "end": end}
            for kind, start, end in sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))]


def find_secrets(text: Column, ranks_path: str, max_chars_per_token: float = 2.0) -> Column:
    """Spans ``(kind, start, end)`` of the secrets of a text column.

    Positions are code points, the end exclusive, ordered by start. A null or
    empty text has none. ``ranks_path`` names a tiktoken rank file that every
    executor can open. A string counts as random at up to
    ``max_chars_per_token`` characters per token.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = rank_encoding(ranks_path)
        for batch in texts:
            yield pd.Series([scan_text(t, encoding, max_chars_per_token) for t in batch], dtype=object)

    return scan(text)


def mask_text(text: str | None, spans, mask: str) -> str | None:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    if text is None or spans is None or not len(spans):
        return text
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end:span["start"]], mask]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def mask_secrets(text: Column, ranks_path: str, mask: str = "[secret]",
                 max_chars_per_token: float = 2.0) -> Column:
    """The text with every secret replaced by ``mask``; null stays null."""
    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_memory()  # of the tasks that this worker ran before
        encoding = rank_encoding(ranks_path)
        for batch in texts:
            yield pd.Series([mask_text(t, scan_text(t, encoding, max_chars_per_token), mask) for t in batch],
                            dtype=object)

    return masked(text)
