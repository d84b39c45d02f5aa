"""Parse archive lines into records, once per line.

Each line is classified exactly once:

* corrupt: blank, not valid JSON, not one JSON object, or ``user``,
  ``place``, ``entities``, ``entities.hashtags`` or a hashtag element of the
  wrong JSON kind (null is allowed);
* a delete notice: any other line with a top-level ``delete`` key, even
  ``"delete": null``;
* a record: every remaining line (tweets, limit notices, ...).

The parse is one ``from_json`` inside a generator (``inline(array(...))``),
which keeps a single parse in the physical plan: a plain projection would
be copied into every filter that Catalyst pushes below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tweetlake.schema import CORRUPT_COLUMN, EXTRA_ENTITIES, LEAVES, raw_schema

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# A line is parsed as the only element of a list with the line's length behind
# it. Text after the object, or a second object, then breaks the list, or the
# length is missing. Only a line that closes the list itself can add keys of its
# own beside it, or give the list again.
BEFORE, BETWEEN, AFTER = '{"items":[', '],"length":', '}'
LIST_END = r"\}\s*\]\s*,"


def _has_top_level_key(value: Column, key: str) -> Column:
    """True when the JSON object has the key, even with a null value.

    The text tests spare nearly every line a second parse; the second one
    finds keys whose letters are written as ``\\u`` escapes.
    """
    return F.coalesce(
        (F.contains(value, F.lit(f'"{key}"')) | value.rlike(r"\\u00[4-7]"))
        & F.array_contains(F.json_object_keys(value), F.lit(key)),
        F.lit(False))


def parse_archive(lines: DataFrame, strict: bool = False,
                  extras: tuple[str, ...] = (), leaves: tuple[str, ...] = LEAVES) -> DataFrame:
    """Parse ``(archive, line_no, value)`` lines into flagged records.

    Output columns: ``archive, line_no, value, is_corrupt, is_delete,
    has_lang, has_user, has_place, id, created_at, text, retweet_count,
    lang, user_id, screen_name, country, hashtags`` and the optional raw
    fields named in ``extras`` (``delete``, ``retweeted_status``,
    ``user_mentions``). Leaves are text, as written; ``hashtags`` lists the
    element texts of the top-level ``entities.hashtags`` (NULL when the list
    is null or missing). All fields of a corrupt line are NULL and its
    flags other than ``is_corrupt`` are false.

    ``leaves`` limits the top-level text fields the parser builds (``id``,
    ``created_at``, ``text``, ``retweet_count``, ``lang``); a job that reads
    none of them skips copying them, long tweet texts included. Without
    ``lang``, ``has_lang`` needs a second look at each line, so keep it
    whenever ``has_lang`` is read.

    With ``strict=True`` the job fails on the first corrupt line it meets.
    """
    record = StructType([f for f in raw_schema(extras, leaves) if f.name != CORRUPT_COLUMN])
    schema = StructType([StructField("items", ArrayType(record)), StructField("length", IntegerType()),
                         StructField(CORRUPT_COLUMN, StringType())])
    value = F.col("value")
    keep = [c for c in lines.columns]
    wrapped = F.concat(F.lit(BEFORE), value, F.lit(BETWEEN), F.length(value).cast("string"), F.lit(AFTER))
    one_object = (F.col(CORRUPT_COLUMN).isNull() & (F.size("items") == 1)
                  & F.get("items", F.lit(0)).isNotNull() & (F.col("length") == F.length(value))
                  & (~value.rlike(LIST_END) | (F.size(F.json_object_keys(wrapped)) == 2)))
    parsed = (lines.select(*keep, F.inline(F.array(F.from_json(wrapped, schema, JSON_OPTIONS))))
              .select(*keep, (~F.coalesce(one_object, F.lit(False))).alias("is_corrupt"),
                      F.get("items", F.lit(0)).alias("record"))
              .select(*keep, "is_corrupt", "record.*"))
    sound = ~F.col("is_corrupt")

    def field(col: Column) -> Column:
        return F.when(sound, col)

    lang_given = F.col("lang").isNotNull() if "lang" in leaves else F.lit(False)
    columns = [
        *keep,
        F.col("is_corrupt"),
        (sound & _has_top_level_key(value, "delete")).alias("is_delete"),
        (sound & (lang_given | _has_top_level_key(value, "lang"))).alias("has_lang"),
        (sound & F.col("user").isNotNull()).alias("has_user"),
        (sound & F.col("place").isNotNull()).alias("has_place"),
        *[field(F.col(name)).alias(name) for name in LEAVES if name in leaves],
        field(F.col("user.id")).alias("user_id"),
        field(F.col("user.screen_name")).alias("screen_name"),
        field(F.col("place.country")).alias("country"),
        field(F.col("entities.hashtags.text")).alias("hashtags"),
    ]
    for name in extras:
        source = F.col(f"entities.{name}") if name in EXTRA_ENTITIES else F.col(name)
        columns.append(field(source).alias(name))

    flagged = parsed
    if strict:
        where = F.concat(F.lit("corrupt archive line: "), F.coalesce(F.col("archive"), F.lit("?")),
                         F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
        flagged = flagged.withColumn(
            "is_corrupt", F.when(F.col("is_corrupt"), F.raise_error(where)).otherwise(F.lit(False)))
    return flagged.select(*columns)


PARSED_RECORD_COLUMNS = ["archive", "line_no", "is_corrupt", "is_delete", "has_lang",
                         "has_user", "has_place", "id", "screen_name", "lang", "country",
                         "hashtags"]


def parsed_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One typed, flagged row per archive line (the public view of the parse)."""
    return parse_archive(lines, strict=strict).select(*PARSED_RECORD_COLUMNS)
