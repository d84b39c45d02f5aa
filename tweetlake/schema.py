"""Schemas of the archive parse and of the typed tweet table."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields read from every archive line. Every leaf is a STRING on purpose: a
# badly typed id must not drop a record from a query that never reads the id,
# and 64-bit ids stay exact. Only the kinds of user, place, entities,
# entities.hashtags and its elements are checked by the parse (an object or
# array where one is expected, null allowed); anything else marks the line
# corrupt.
CORE_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("place", T.StructType([T.StructField("country", T.StringType())])),
]

HASHTAGS_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

CORRUPT_COLUMN = "_corrupt_record"

# Optional fields, captured as raw JSON text so that their shape never
# decides whether a line is corrupt. They are parsed again, cheaply, only by
# the jobs that need them.
EXTRA_TOP_LEVEL = ("delete", "retweeted_status")
EXTRA_ENTITIES = ("user_mentions",)


LEAVES = ("id", "created_at", "text", "retweet_count", "lang")


def raw_schema(extras: tuple[str, ...] = (), leaves: tuple[str, ...] = LEAVES) -> T.StructType:
    """The parse schema, with the named optional fields added as raw text.

    ``leaves`` names the top-level text fields to build; the others are
    skipped by the parser. ``user``, ``place`` and ``entities`` are always
    parsed, because their JSON kind decides whether a line is corrupt.
    """
    unknown = set(extras) - set(EXTRA_TOP_LEVEL) - set(EXTRA_ENTITIES)
    if unknown:
        raise ValueError(f"unknown optional fields: {sorted(unknown)}")
    if set(leaves) - set(LEAVES):
        raise ValueError(f"unknown leaves: {sorted(set(leaves) - set(LEAVES))}")
    entity_fields = [T.StructField("hashtags", HASHTAGS_TYPE)]
    entity_fields += [T.StructField(name, T.StringType())
                      for name in EXTRA_ENTITIES if name in extras]
    fields = [f for f in CORE_FIELDS if f.name not in LEAVES or f.name in leaves]
    fields.append(T.StructField("entities", T.StructType(entity_fields)))
    fields += [T.StructField(name, T.StringType())
               for name in EXTRA_TOP_LEVEL if name in extras]
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    return T.StructType(fields)


# The typed tweet table written by the normaliser and read back by the
# table jobs.
TWEET_TABLE_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("lang", T.StringType()),
    T.StructField("country", T.StringType()),
])

TWEET_COLUMNS = [f.name for f in TWEET_TABLE_SCHEMA.fields]

# One row per archive line.
LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
