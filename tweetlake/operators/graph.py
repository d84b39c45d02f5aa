"""Graph jobs over accounts and hashtags, as iterated DataFrame joins.

* Connected components use the large-star / small-star rounds of Kiveris
  et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each
  round is a grouped minimum and a join, and the edge set shrinks to stars
  around each component's least vertex in O(log^2 n) rounds.
* PageRank is the power iteration with uniform teleport and dangling mass
  spread uniformly, run to a fixed-point tolerance.
* Communities use weighted label propagation (Raghavan, Albert and Kumara,
  2007) with ties broken by the least label, so every run gives one answer.

Every round writes its result once to the session's checkpoint folder and
reads it back (see :class:`tweetlake.session.RoundStore`), so lineage stays
one round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.session import RoundStore


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """``(vertex, component)``: the least vertex (by bytes) of each component.

    ``vertices`` has a column ``vertex``; ``edges`` has ``src`` and ``dst``
    (undirected; self-loops and repeats are ignored). A vertex without
    edges is its own component.
    """
    store = RoundStore(edges.sparkSession, "components")
    # Orient every edge from the greater to the lesser endpoint.
    e, stats = store.write(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct(), "edges", [F.count(F.lit(1)).alias("edges")])
    e_count = stats["edges"]
    for _ in range(max_rounds):
        # Large star: every vertex's greater neighbours attach to the least
        # member of its closed neighbourhood.
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        low = low.select("u", F.least("u", "m").alias("m"))
        large = (both.join(low, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Small star: every vertex and its lesser neighbours attach to the
        # least of them.
        low2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low2, "u").select(F.col("v").alias("u"), "m")
                 .unionByName(low2.select("u", "m"))
                 .filter(F.col("u") != F.col("m"))
                 .select("u", F.col("m").alias("v"))
                 .distinct())
        # An edge is new when its vertex pointed elsewhere before; the edge
        # sets are equal when the count and the number of kept edges match.
        flagged = small.join(e.select("u", "v", F.lit(True).alias("kept")), ["u", "v"], "left")
        e, stats = store.write(flagged, "edges", [
            F.count(F.lit(1)).alias("edges"),
            F.count_if(F.col("kept").isNull()).alias("new_edges")])
        e = e.select("u", "v")
        if stats["new_edges"] == 0 and stats["edges"] == e_count:
            break
        e_count = stats["edges"]
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At convergence every edge points from a vertex to its component's least vertex.
    labelled = e.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return (vertices.select("vertex").distinct()
            .join(labelled, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 400, rounds_per_write: int = 10,
             partitions: int | None = None) -> DataFrame:
    """``(vertex, rank)``: PageRank of a weighted directed graph.

    ``edges`` has ``src``, ``dst`` and ``w`` (repeated edges add up;
    self-loops are kept). Vertices are the endpoints of the edges; ranks sum
    to one; the rank of vertices without out-edges is spread uniformly, like
    the teleport.

    With dangling rank spread like the teleport, the PageRank vector is the
    normalised solution of ``x = (1 - d) / N + d P x`` where the columns of
    ``P`` for vertices without out-edges are zero (Langville and Meyer,
    "Deeper Inside PageRank", 2004). That iteration needs no global sum per
    round, so ``rounds_per_write`` rounds are chained in one plan (each reads
    the previous round once), then written to the shared folder with the L1
    change of the last round observed during the write. Iteration stops when
    that change is below ``tol``; the result is normalised once at the end.

    Each vertex also has a zero-weight link to itself that carries its
    previous value to the round's aggregate. The links are hash-partitioned
    by source and kept in memory, so a round shuffles only the values.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, "pagerank")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))
    out = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    vertices, stats = store.write(
        weighted.select(F.col("src").alias("vertex"))
        .unionByName(weighted.select(F.col("dst").alias("vertex"))).distinct(),
        "vertices", [F.count(F.lit(1)).alias("n")])
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    shares = (weighted.join(out, "src")
              .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"),
                      F.lit(False).alias("is_self")))
    selves = vertices.select(F.col("vertex").alias("src"), F.col("vertex").alias("dst"),
                             F.lit(0.0).alias("share"), F.lit(True).alias("is_self"))
    links = shares.unionByName(selves).repartition(parts, "src").persist()
    teleport = (1.0 - damping) / n
    values = vertices.select("vertex", F.lit(1.0 / n).alias("x"))
    total = 1.0
    try:
        done = 0
        while done < max_iter:
            step = values
            for _ in range(min(rounds_per_write, max_iter - done)):
                joined = links.join(step.withColumnRenamed("vertex", "src"), "src")
                step = (joined.groupBy(F.col("dst").alias("vertex"))
                        .agg(F.sum(F.col("x") * F.col("share")).alias("c"),
                             F.max(F.when(F.col("is_self"), F.col("x"))).alias("old"))
                        .select("vertex", (F.lit(teleport) + F.lit(damping) * F.col("c")).alias("x"),
                                "old"))
                done += 1
            written, stats = store.write(step, "values", [
                F.sum(F.abs(F.col("x") - F.col("old"))).alias("delta"),
                F.sum("x").alias("total")])
            values = written.select("vertex", "x")
            total = stats["total"]
            if stats["delta"] < tol:
                break
        else:
            raise RuntimeError(f"ranks did not settle within {tol} in {max_iter} rounds")
    finally:
        links.unpersist()
    return values.select("vertex", (F.col("x") / F.lit(total)).alias("rank"))


def label_propagation(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200,
                      self_weight: float = 1.0) -> DataFrame:
    """``(vertex, label)``: communities by weighted label propagation.

    ``edges`` has ``src``, ``dst`` and ``w`` and is read as undirected.
    Each round every vertex takes the label with the greatest total edge
    weight among its neighbours and itself (its own label weighs
    ``self_weight``), ties broken by the least label; a vertex without
    neighbours keeps its own. Stops when no label changes; labels that still
    change after ``max_rounds`` rounds are an error.
    """
    store = RoundStore(edges.sparkSession, "communities")
    e = edges.filter(F.col("src") != F.col("dst"))
    both, _ = store.write(
        e.select(F.col("src").alias("u"), F.col("dst").alias("v"), "w")
        .unionByName(e.select(F.col("dst").alias("u"), F.col("src").alias("v"), "w"))
        .groupBy("u", "v").agg(F.sum("w").cast("double").alias("w")), "links")
    labels, _ = store.write(
        vertices.select("vertex").distinct().select("vertex", F.col("vertex").alias("label")),
        "labels")
    for _ in range(max_rounds):
        neighbour_votes = both.join(labels.select(F.col("vertex").alias("v"), "label"), "v") \
            .select("u", "label", "w")
        # Each vertex also votes for its own label with weight ``self_weight``,
        # which stops two sides of a bipartite graph from swapping labels
        # every round.
        own_votes = labels.select(F.col("vertex").alias("u"), "label",
                                  F.lit(float(self_weight)).alias("w"))
        votes = (neighbour_votes.unionByName(own_votes)
                 .groupBy("u", "label").agg(F.sum("w").alias("score")))
        best = votes.groupBy("u").agg(
            F.min_by("label", F.struct(-F.col("score"), F.col("label"))).alias("new"))
        new = (labels.join(best.withColumnRenamed("u", "vertex"), "vertex", "left")
               .select("vertex", F.coalesce("new", "label").alias("label"),
                       F.col("label").alias("old")))
        written, stats = store.write(new, "labels", [
            F.count_if(F.col("label") != F.col("old")).alias("changed")])
        labels = written.select("vertex", "label")
        if stats["changed"] == 0:
            return labels
    raise RuntimeError(f"labels did not settle in {max_rounds} rounds")
