"""Column helpers shared by the text operators."""

from __future__ import annotations

import base64
import ctypes
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Marked places in a text: kind, first code point, code point after the last.
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: How byte-level vocabularies split a text before merging: contractions,
#: then letters, numbers or other marks, each with the space before them.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: Marks that stand for one token wherever they occur in a text.
MARKS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def rank_encoding(path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks, one per line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARKS)


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text; each of ``MARKS`` gives a single one."""
    return encoding.encode(text, allowed_special="all")


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps Python workers for later tasks. Without this, each goes on
    holding what its largest batch took.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
