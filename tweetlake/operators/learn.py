"""Models learned from the archive: language, tag suggestions and topics.

All three learn with distributed Spark jobs: Naive Bayes and the tag
association counts are sums per (label, feature) with partial aggregation,
and topics come from Spark ML's k-means. What reaches the driver is a model
whose size is fixed by its parameters (classes or topics x hashed features),
never the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.session import RoundStore

#: Tweets that are scored together, about; a task holds the tags of all their words.
TWEETS_PER_BLOCK = 20_000
#: Tweets of a block whose scores are summed at a time.
KEYS_AT_ONCE = 2_000

_MARKUP = r"(https?://\S+|[#@]\S+)"


def plain_text(text: Column) -> Column:
    """Lower-cased text without links, hashtags and mentions."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(text, _MARKUP, " "), r"\s+", " ")))


def char_trigrams(text: Column) -> Column:
    """Overlapping character trigrams of the plain text, padded with spaces.

    One regular-expression pass: a lookahead captures the three characters
    at every position, so long texts cost time linear in their length.
    """
    padded = F.concat(F.lit("  "), plain_text(text), F.lit("  "))
    return F.regexp_extract_all(padded, F.lit("(?s)(?=(.{3}))"), F.lit(1))


def words(text: Column) -> Column:
    """Distinct words of at least two letters, without links, tags and mentions."""
    tokens = F.split(plain_text(text), r"[^\p{L}\p{N}_']+")
    return F.array_distinct(F.filter(tokens, lambda w: F.length(w) >= 2))


# Language identification ---------------------------------------------------

def train_language_model(labelled: DataFrame, num_features: int = 1 << 16,
                         smoothing: float = 1.0):
    """Fit a language model on ``(text, lang)`` rows; returns (labels, model).

    Features are hashed character trigrams of the plain text; the classifier
    is multinomial Naive Bayes, trained by one sum per (language, feature).
    """
    # Written once, so the label index and every Naive Bayes pass read the
    # features instead of parsing the sources again.
    data, _ = RoundStore(labelled.sparkSession, "language_model").write(
        labelled.select(char_trigrams(F.col("text")).alias("grams"), "lang"), "training")
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(data)
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ]).fit(indexer.transform(data))
    return list(indexer.labels), model


def predict_language(trained, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``predicted_lang`` and its ``probability``."""
    labels, model = trained
    scored = model.transform(rows.select(*keep, char_trigrams(F.col("text")).alias("grams")))
    label_names = F.array(*[F.lit(label) for label in labels])
    return scored.select(
        *keep,
        F.element_at(label_names, F.col("prediction").cast("int") + 1).alias("predicted_lang"),
        F.array_max(vector_to_array("probability")).alias("probability"))


def known_language(rows: DataFrame) -> DataFrame:
    """Rows whose language is known: lang present and not 'und'."""
    return rows.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()
                       & (F.col("lang") != "und"))


# Hashtag suggestion -----------------------------------------------------------

def tag_associations(tagged: DataFrame, per_word: int = 20, smoothing: float = 1.0) -> DataFrame:
    """``(word, tags)``: for each word the ``per_word`` tags it speaks for most, as ``(hashtag, score)``.

    ``tagged`` has ``text`` and a non-empty ``hashtags`` array. The score is
    the log lift ``log P(tag | word) - log P(tag)``, with ``P(tag | word)``
    smoothed. Every word and every tag counts, however common or rare; the
    smoothing keeps the score of pairs seen once low. As a word has at most
    ``per_word`` tags, common words cannot link each tweet with every tag.
    """
    docs, stats = RoundStore(tagged.sparkSession, "tag_associations").write(
        tagged.select(words(F.col("text")).alias("words"),
                      F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())).alias("tags")).filter(F.size("tags") > 0),
        "tagged", [F.count(F.lit(1)).alias("n")])
    word_df = docs.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_w"))
    tag_df = docs.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_t"))
    n_tags = tag_df.count()
    pairs = (docs.select(F.explode("words").alias("word"), "tags")
             .select("word", F.explode("tags").alias("hashtag"))
             .groupBy("word", "hashtag").agg(F.count(F.lit(1)).alias("n_wt")))
    lift = (F.log((F.col("n_wt") + smoothing) / (F.col("n_w") + smoothing * n_tags))
            - F.log(F.col("n_t") / F.lit(float(stats["n"] or 1))))
    order = Window.partitionBy("word").orderBy(F.col("score").desc(), F.col("hashtag"))
    return (pairs.join(word_df, "word").join(tag_df, "hashtag").select("word", "hashtag", lift.alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_word)
            .groupBy("word").agg(F.collect_list(F.struct("hashtag", "score")).alias("tags")))


def best_tags(tweets: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """``(key, rank, hashtag, score)``: the ``k`` tags with the greatest sums for each key of ``tweets``.

    ``tweets`` has ``key`` and ``words``; ``known`` has the ``tags`` of each ``word``, as from ``tag_associations``.
    """
    keys = tweets["key"].combine_chunks().dictionary_encode("encode")
    texts, tags = tweets["words"].combine_chunks(), known["tags"].combine_chunks()
    names = tags.flatten().field("hashtag")
    hashtags = names.unique().sort()
    tag, score = pc.index_in(names, hashtags).to_numpy(), tags.flatten().field("score").to_numpy()
    counts = tags.value_lengths().to_numpy()
    starts = np.cumsum(counts) - counts
    word = pc.index_in(texts.flatten(), known["word"].combine_chunks()).fill_null(-1).to_numpy()
    owner = keys.indices.to_numpy()[texts.value_parent_indices().to_numpy()]
    order = np.argsort(owner, kind="stable")
    order = order[word[order] >= 0]
    word, owner = word[order], owner[order]
    found = []
    for first in range(0, len(keys.dictionary), KEYS_AT_ONCE):
        low, high = np.searchsorted(owner, [first, first + KEYS_AT_ONCE])
        n = counts[word[low:high]]
        at = np.repeat(starts[word[low:high]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs, place = np.unique(np.repeat(owner[low:high].astype(np.int64), n) * len(hashtags) + tag[at], return_inverse=True)
        sums = np.bincount(place, score[at], len(pairs))
        of, named = np.divmod(pairs, max(1, len(hashtags)))
        best = np.lexsort((named, -sums, of))
        rank = np.arange(len(best)) - np.searchsorted(of, of[best])
        best, rank = best[rank < k], rank[rank < k]
        found.append((of[best], rank + 1, named[best], sums[best]))
    of, rank, named, sums = map(np.concatenate, zip(*found))
    return pa.table({"key": keys.dictionary.take(pa.array(of)), "rank": pa.array(rank, pa.int32()),
                     "hashtag": hashtags.take(pa.array(named)), "score": sums})


def words_of_blocks(tweets: DataFrame, associations: DataFrame) -> DataFrame:
    """``(part, word, tags)``: the associations of each block's words, once a block; ``tweets`` has ``block`` and ``words``."""
    return tweets.select(F.col("block").alias("part"), F.explode("words").alias("word")).distinct().join(associations, "word")


def suggest_hashtags(untagged: DataFrame, associations: DataFrame, key: str,
                     k: int = 3) -> DataFrame:
    """``(key, rank, hashtag, score)``: the ``k`` best tags for each tweet.

    A tweet's score for a tag sums the associations of its words with the
    tag. Tweets are scored in blocks: each block gets the associations of its
    words once, however often they occur in it, and only the best tags leave
    it. A tweet none of whose words occurs in a tagged tweet has no row.
    """
    tweets, stats = RoundStore(untagged.sparkSession, "hashtag_suggestion").write(
        untagged.select(F.col(key).alias("key"), words(F.col("text")).alias("words")).filter(F.size("words") > 0),
        "untagged", [F.count(F.lit(1)).alias("n")])
    blocks = 1 + (stats["n"] or 0) // TWEETS_PER_BLOCK
    tweets = tweets.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))

    def score(block: pa.Table, its_words: pa.Table) -> pa.Table:
        return best_tags(block, its_words, k)

    key_type = untagged.schema[key].dataType.simpleString()
    return (tweets.groupBy("block").cogroup(words_of_blocks(tweets, associations).groupBy("part"))
            .applyInArrow(score, f"key {key_type}, rank int, hashtag string, score double").withColumnRenamed("key", key))


# Topics --------------------------------------------------------------------

def _nearest_topic(bags: DataFrame, k: int, max_iter: int, num_features: int, seed: int) -> DataFrame:
    """``bags`` with the ``topic`` that k-means finds for their ``tokens``."""
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_features),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # Vectors are sparse, and only the row solver takes fewer different ones than topics.
        KMeans(k=k, maxIter=max_iter, seed=seed, predictionCol="topic", solver="row"),
    ]).fit(bags).transform(bags)


def topic_clusters(docs: DataFrame, k: int = 8, max_iter: int = 20, num_features: int = 1 << 14,
                   top: int = 10, seed: int = 7) -> DataFrame:
    """``(topic, rank, hashtag, weight, tweets)``: each topic's leading hashtags.

    ``docs`` has ``text`` and ``hashtags``. Each tweet becomes a vector of
    its hashed words and tags (written ``#tag``), rare ones weighing more, and
    k-means finds ``k`` topics; ``tweets`` counts those of a topic. Every
    hashtag is then counted in every topic: ``weight`` is the share of the
    topic's tweets that carry it. Tweets without words and tags are left out.
    """
    tags = F.array_distinct(F.filter(F.coalesce("hashtags", F.array().cast("array<string>")), lambda t: t.isNotNull()))
    marked = F.transform(tags, lambda t: F.concat(F.lit("#"), t))
    store = RoundStore(docs.sparkSession, "topics")
    bags, stats = store.write(
        docs.select(tags.alias("tags"), F.concat(words(F.coalesce("text", F.lit(""))), marked).alias("tokens"))
        .filter(F.size("tokens") > 0), "bags", [f(F.xxhash64(F.array_sort("tokens"))).alias(f.__name__) for f in (F.min, F.max)])
    if stats["min"] == stats["max"]:  # no two tweets differ
        placed = bags.select(F.lit(0).alias("topic"), "tags")
    else:
        placed, _ = store.write(_nearest_topic(bags, k, max_iter, num_features, seed).select("topic", "tags"), "placed")
    sizes = placed.groupBy("topic").agg(F.count(F.lit(1)).alias("tweets"))  # at most k rows
    counts = (placed.select("topic", F.explode("tags").alias("hashtag"))
              .groupBy("topic", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(F.broadcast(sizes), "topic")
            .select("topic", "rank", "hashtag", (F.col("n") / F.col("tweets")).alias("weight"), "tweets"))
