"""Upkeep of raw archives: one clean archive from several, and a report of the fields in use."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.columns import strict_bigint
from tweetlake.operators.records import records
from tweetlake.operators.tables import deleted_ids


def clean_records(archives: list[DataFrame]) -> DataFrame:
    """``(archive, line_no, value)``: the records of all archives, each tweet once and no deleted one.

    The archives are parsed with ``delete`` and ``retweeted_status``. A notice
    in any of them removes the tweet it names and its retweets. Of other
    records with one id the least by ``(archive, line_no)`` stays, on a tie
    that of the archive listed first. A record without a readable id stays,
    but counts once if the same line is listed again.
    """
    deleted, kept = None, None
    for number, parsed in enumerate(archives):
        ids = deleted_ids(parsed)
        deleted = ids if deleted is None else deleted.unionByName(ids)
        # Ids hold no slash, so the key of a line never equals one.
        line = F.concat_ws("/", F.lit(number), "archive", "line_no")
        rows = records(parsed).select(
            "archive", "line_no", F.lit(number).alias("source"), "value",
            F.coalesce(strict_bigint("id").cast("string"), line).alias("key"),
            strict_bigint(F.get_json_object("retweeted_status", "$.id")).cast("string").alias("original"))
        kept = rows if kept is None else kept.unionByName(rows)
    deleted = deleted.select(F.col("tweet_id").cast("string").alias("key")).distinct()
    # Most records retweet nothing. They look up their own key, as nulls would all meet in one task.
    kept = (kept.withColumn("original", F.coalesce("original", "key"))
            .join(deleted.withColumnRenamed("key", "original"), "original", "left_anti")
            .join(deleted, "key", "left_anti"))
    first = F.min(F.struct("archive", "line_no", "source", "value")).alias("first")
    return kept.groupBy("key").agg(first).select("first.archive", "first.line_no", "first.value")


class Members(list):
    """The ``(key, value)`` pairs of a JSON object, repeated keys included."""


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_int=float, parse_constant=_no_number)
KINDS = {str: "string", float: "number", bool: "boolean", type(None): "null", Members: "object", list: "array"}


def fields_of(line: str | None) -> set[tuple[str, str]]:
    """``(path, kind)`` of every value inside a line's JSON object; none if the line isn't one object."""
    try:
        top = DECODER.decode(line or "")
    except (ValueError, RecursionError):
        return set()
    found, open_values = set(), [(None, top)] if isinstance(top, Members) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, Members):
            inside = [(key if path is None else f"{path}.{key}", child) for key, child in value]
        else:
            inside = [(f"{path}[]", child) for child in value]
        found.update((at, KINDS[type(child)]) for at, child in inside)
        open_values += [(at, child) for at, child in inside if isinstance(child, list)]
    return found


def field_report(lines: DataFrame) -> DataFrame:
    """``(path, kind, n)``: every field of the archive's JSON objects and the number of lines that have it.

    A path joins the keys that lead to a value by dots; the elements of an
    array have its path and ``[]``. Objects nested too deep for Python's JSON
    parser are skipped like invalid lines. Lines are counted within each
    batch, so only a few rows per field are shuffled.
    """
    schema = pa.schema([("path", pa.string()), ("kind", pa.string()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for line in batch.column(0).to_pylist():
                counts.update(fields_of(line))
            # Half of a surrogate pair can be escaped in a key, but not written.
            rows = [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in counts.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else ([], [], []), schema)], schema=schema)

    return (lines.select("value").mapInArrow(count, "path string, kind string, n long")
            .groupBy("path", "kind").agg(F.sum("n").alias("n")))
