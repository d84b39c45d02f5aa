"""From raw documents to packed training sequences, stage by stage.

``run`` applies the stages of ``STAGES`` in order to the ``documents`` table of
a folder. Each stage takes what the one before it kept and writes its result
to the session's shared folder, so a stage that fails is the only one to
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.llm.mixture import mix_documents
from tweetlake.llm.near_duplicates import drop_near_duplicates
from tweetlake.llm.packing import pack_documents
from tweetlake.llm.quality_rules import keep_good_documents
from tweetlake.llm.queries import END_ID, RANKS, table, tokenizer_file
from tweetlake.llm.secret_scan import mask_secrets
from tweetlake.session import RoundStore


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact or near copies."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = mask_secrets(docs["text"], tokenizer_file(RANKS))
    changed = docs.withColumn("text", masked)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its share of the words."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens; one row per piece."""
    return pack_documents(docs, tokenizer_file(RANKS), END_ID)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("secrets", hide_secrets),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    store = RoundStore(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs, _ = store.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
