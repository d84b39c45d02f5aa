"""The account and hashtag graphs of an archive, and analyses over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.operators.graph import connected_components, label_propagation, pagerank
from tweetlake.operators.records import hashtag_occurrences, with_user

MENTIONS_TYPE = "array<struct<screen_name: string>>"


def hashtag_components(recs: DataFrame) -> DataFrame:
    """``(hashtag, component)``: clusters of tags that share records.

    Two tags are linked when some record with an author carries both. A
    record's tags are linked to its least tag only (a star), which keeps
    the graph's connectivity with one edge per tag instead of every pair.
    """
    tags = F.array_distinct(F.transform(F.col("hashtags"),
                                        lambda t: F.coalesce(t, F.lit("null"))))
    per_record = with_user(recs).select(tags.alias("tags")).filter(F.size("tags") >= 2)
    edges = per_record.select(F.explode("tags").alias("src"),
                              F.array_min("tags").alias("dst"))
    vertices = hashtag_occurrences(recs).select(F.col("hashtag").alias("vertex"))
    comps = connected_components(vertices, edges)
    return comps.select(F.col("vertex").alias("hashtag"), "component")


def mention_edges(recs_with_mentions: DataFrame) -> DataFrame:
    """``(src, dst)``: author to each non-null mentioned screen name.

    Needs a parse with the raw ``user_mentions`` field; records without an
    author name give no edges.
    """
    authored = recs_with_mentions.filter(F.col("has_user") & F.col("screen_name").isNotNull())
    mentioned = F.from_json(F.col("user_mentions"), MENTIONS_TYPE).getField("screen_name")
    return (authored.select(F.col("screen_name").alias("src"),
                            F.explode(mentioned).alias("dst"))
            .filter(F.col("dst").isNotNull()))


def mention_components(recs_with_mentions: DataFrame) -> DataFrame:
    """``(screen_name, component)``: accounts linked by mentions, undirected.

    Vertices are every author with a screen name and every mentioned name.
    """
    authors = (recs_with_mentions.filter(F.col("has_user") & F.col("screen_name").isNotNull())
               .select(F.col("screen_name").alias("vertex")))
    edges = mention_edges(recs_with_mentions)
    vertices = authors.unionByName(edges.select(F.col("dst").alias("vertex")))
    comps = connected_components(vertices, edges.filter(F.col("src") != F.col("dst")))
    return comps.select(F.col("vertex").alias("screen_name"), "component")


def retweet_edges(recs_with_retweets: DataFrame) -> DataFrame:
    """``(src, dst, w)``: retweeter to retweeted account, one per retweet.

    Needs a parse with the raw ``retweeted_status`` field.
    """
    original = F.get_json_object(F.col("retweeted_status"), "$.user.screen_name")
    return (recs_with_retweets.filter(F.col("has_user"))
            .select(F.col("screen_name").alias("src"), original.alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select("src", "dst", F.lit(1.0).alias("w")))


def retweet_pagerank(recs_with_retweets: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(screen_name, rank)``: PageRank over who retweets whom."""
    ranks = pagerank(retweet_edges(recs_with_retweets), damping=damping)
    return ranks.select(F.col("vertex").alias("screen_name"), "rank")


def user_communities(recs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(screen_name, community, size)``: communities of the account graph.

    The graph joins an author to every account they mention or retweet,
    undirected, weighted by how often. ``community`` is the label the
    account settled on and ``size`` the number of accounts sharing it.
    """
    mentions = mention_edges(recs).select("src", "dst", F.lit(1.0).alias("w"))
    edges = mentions.unionByName(retweet_edges(recs)).filter(F.col("src") != F.col("dst"))
    vertices = (recs.filter(F.col("has_user") & F.col("screen_name").isNotNull())
                .select(F.col("screen_name").alias("vertex"))
                .unionByName(edges.select(F.col("dst").alias("vertex"))))
    labels = label_propagation(vertices, edges, max_rounds=max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("vertex").alias("screen_name"), F.col("label").alias("community"),
                    "size"))
