"""Groups of tweets that carry nearly the same words.

This is an exact set-similarity join: every pair of word sets that is alike
enough is found, without comparing all pairs. Words are ranked from the rarest
to the most common. If two sets share most of their words, they also share one
of each other's first few, so only those are indexed (the prefix filter of
Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning", 2006). Sets whose sizes or places of the shared word rule a
match out are dropped before the words themselves are compared, and so are those
that differ in too many bits of a number made from their words (Sandes, Teodoro
and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
Operations", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.operators.graph import connected_components
from tweetlake.operators.ingest import first_complete_records
from tweetlake.session import RoundStore


def word_set(text: Column) -> Column:
    """The distinct pieces of a text between spaces, tabs and line ends, sorted."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(text, r"[ \t\n\r]+"), "")))


def least_shared(size: Column, percent: int) -> Column:
    """The fewest words that a set shares with one that is alike: ``percent`` of its own, rounded up."""
    return F.ceil(size * percent / F.lit(100))


def word_bit(word: Column) -> Column:
    """One of the 64 bits of a number, picked by the word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))


def likely_pairs(sets: DataFrame, store: RoundStore, percent: int) -> DataFrame:
    """``(src, dst)``: ids of sets that may be alike; no pair that is alike is missing.

    ``sets`` is as for ``alike_sets``.
    """
    size = F.size("words").cast("long")
    words = sets.select("id", size.alias("size"), F.explode("words").alias("word"))
    ranks = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = (words.join(ranks, "word").groupBy("id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"), F.bit_xor(word_bit(F.col("word"))).alias("bits")))
    first = F.slice("ranked.word", F.lit(1), (F.col("size") - least_shared(F.col("size"), percent) + 1).cast("int"))
    index, _ = store.write(ranked.select("id", "size", "bits", F.posexplode(first).alias("at", "word")), "index")
    a, b = (index.select(*[F.col(name).alias(f"{x}_{name}") for name in ("id", "size", "at", "bits")], "word") for x in ("a", "b"))
    # Shared words come in one order in both sets, so at most the shorter rest follows the first of them.
    most = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    both = F.col("a_size") + F.col("b_size")
    # Each bit that differs stands for at least one word that only one of the sets has.
    apart = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    return (a.join(b, "word").filter((F.struct("a_size", "a_id") < F.struct("b_size", "b_id"))
                                     & (100 * F.col("a_size") >= percent * F.col("b_size"))
                                     & (most * (100 + percent) >= percent * both)
                                     & (apart * (100 + percent) <= (100 - percent) * both))
            .select(F.col("a_id").alias("src"), F.col("b_id").alias("dst")).distinct())


def alike_sets(sets: DataFrame, store: RoundStore, percent: int) -> DataFrame:
    """``(src, dst)``: ids of sets that share at least ``percent`` of the words found in either.

    ``sets`` has a unique ``id`` and ``words``, none of them empty.
    """
    pairs = likely_pairs(sets, store, percent)
    sides = [sets.select(F.col("id").alias(x), F.col("words").alias(f"{x}_words")) for x in ("src", "dst")]
    shared = F.size(F.array_intersect("src_words", "dst_words"))
    total = F.size("src_words") + F.size("dst_words") - shared
    return pairs.join(sides[0], "src").join(sides[1], "dst").filter(100 * shared >= percent * total).select("src", "dst")


def copied_text_groups(parsed: DataFrame, percent: int = 80) -> DataFrame:
    """``(tweet_id, group_id, tweets, authors)``: tweets of several accounts with nearly the same words.

    ``parsed`` carries ``retweeted_status``. Each tweet counts once, by its
    first complete record; retweets and tweets without words are left out. Two
    tweets are alike if they share at least ``percent`` of the words found in
    either, whatever the order and number of the words; tweets joined through
    others are in one group. ``group_id`` is the least tweet id of the group.
    Equal word sets are compared once for all their tweets.
    """
    store = RoundStore(parsed.sparkSession, "copied-texts")
    marked = parsed.withColumn("is_retweet", F.col("retweeted_status").isNotNull())
    tweets, _ = store.write(
        first_complete_records(marked, ("user_id", "text", "is_retweet")).filter("not is_retweet")
        .select("tweet_id", "user_id", word_set(F.col("text")).alias("words")).filter(F.size("words") > 0)
        .withColumn("id", F.sha2(F.array_join("words", " "), 256)), "tweets")
    sets, _ = store.write(tweets.groupBy("id").agg(F.first("words").alias("words")), "sets")
    links, _ = store.write(alike_sets(sets, store, percent), "links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    classes, _ = store.write(connected_components(linked, links), "classes")
    grouped, _ = store.write(tweets.drop("words").join(classes.withColumnRenamed("vertex", "id"), "id", "left").select(
        "tweet_id", "user_id", F.coalesce("component", "id").alias("component")), "grouped")
    per_author = grouped.groupBy("component", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("tweet_id").alias("least"))
    groups = per_author.groupBy("component").agg(
        F.min("least").alias("group_id"), F.sum("n").alias("tweets"), F.count(F.lit(1)).alias("authors")).filter("authors > 1")
    return grouped.join(groups, "component").select("tweet_id", "group_id", "tweets", "authors")
