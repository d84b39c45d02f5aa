"""The text, page and vector operators over a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and applies one operator to a
whole table. The folder may be in any store that Spark reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.llm.common import span_list
from tweetlake.llm.language_id import language_of, learn_filters
from tweetlake.llm.mixture import mixture_shares
from tweetlake.llm.near_duplicates import near_duplicates
from tweetlake.llm.packing import pack_documents
from tweetlake.llm.personal_data import find_personal_data
from tweetlake.llm.quality_rules import base_failed, quality_verdicts
from tweetlake.llm.secret_scan import find_secrets
from tweetlake.llm.sharding import even_tree, place_documents
from tweetlake.llm.token_alignment import align_documents
from tweetlake.llm.token_counts import token_counts
from tweetlake.llm.vector_search import top_inner_products

#: Vocabulary files below the folder in TOKENIZER_DIR, and the id that ends a document.
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _counts(spans: str, kinds: tuple[str, ...]) -> list:
    found = F.transform(spans, lambda s: s["kind"])
    return [F.size(F.filter(found, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five greatest inner products for every fiftieth vector.

    Components are scaled by 256 and rounded down, so scores are whole
    numbers. Vectors with null or non-finite components take no part.
    """
    scaled = table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")),
                                      F.floor(256 * x.cast("double")).cast("double"))).alias("vector"))
    return top_inner_products(scaled, scaled.filter(F.col("vec_id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file(PIECES))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known formats, all places."""
    found = find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *_counts("base", ("email", "ip", "card", "phone")),
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of exact and near copies."""
    return near_duplicates(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of those, all places."""
    found = table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text"), tokenizer_file(RANKS)).alias("spans"))
    base = found.withColumn("base", F.filter("spans", lambda s: s["kind"] != "random"))
    return base.select("doc_id", *_counts("base", ("assign", "access", "hex")),
                       F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                       span_list(F.col("spans")).alias("spans"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixture_shares(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    filters = learn_filters(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 1024: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file(RANKS), END_ID)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    found = quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        base_failed(F.col("m")).alias("base_failed"), "kept")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    return align_documents(table(spark, folder, "documents"), tokenizer_file(RANKS), tokenizer_file(PIECES),
                           groups_sha256=F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place on 16 shards, and its shard after a seventeenth has joined."""
    return place_documents(table(spark, folder, "documents"), even_tree(16), even_tree(17)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
