"""Mix sources of text to target shares of the corpus, word by word.

Documents get hash-random keys and are sorted by them within their source,
over all machines. Running sums of their word counts then show where each
source reaches its budget: documents before that point are taken once more
than those after it, and the document at the point is taken in part. A source
whose budget exceeds its size is repeated whole first. Everything is DataFrame
expressions; only keys and counts are shuffled, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.llm.common import spare_name, word_count
from tweetlake.session import RoundStore

#: The most times that a source may be repeated.
MAX_EPOCHS = 3
#: Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = 3

#: Splits a text after each word, so that the parts joined give the text again.
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def sums_before(df: DataFrame, group: list[str], order: list[str], values: list[str],
                store: RoundStore, name: str) -> DataFrame:
    """Adds ``before_<value>``: its sum over the group's earlier rows.

    ``order`` is unique within a group. The rows are range-partitioned by
    group and order, so a large group lies in many slices; each slice adds up
    its own rows and the total of the slices before it.
    """
    keys = [F.col(c).asc_nulls_last() for c in [*group, *order]]
    sliced, _ = store.write(df.repartitionByRange(*keys).withColumn("slice", F.spark_partition_id()), name)
    totals = sliced.groupBy("slice", *group).agg(*[F.sum(v).alias(f"total_{v}") for v in values])
    earlier_slices = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col("slice").alias("s"), *[F.col(c).alias(f"g_{c}") for c in group],
                            *[F.coalesce(F.sum(f"total_{v}").over(earlier_slices), F.lit(0)).alias(f"carried_{v}")
                              for v in values])
    same = F.col("slice") == F.col("s")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"g_{c}"))
    earlier_rows = (Window.partitionBy("slice", *group).orderBy(*[F.col(c).asc_nulls_last() for c in order])
                    .rowsBetween(Window.unboundedPreceding, -1))
    within = sliced.select("*", *[F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(f"within_{v}")
                                  for v in values])
    return within.join(carried, same).select(
        *df.columns, *[(F.col(f"carried_{v}") + F.col(f"within_{v}")).alias(f"before_{v}") for v in values])


def source_targets(sizes: DataFrame, store: RoundStore) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    The targets share the total of all sizes by weight. None exceeds
    ``MAX_EPOCHS`` times its source's size; what is left over is shared again
    by weight. In order of size per weight, a source meets its limit exactly
    when an equal share per weight of what the sources before it leave does.
    """
    ranked = sums_before(sizes.withColumn("one", F.lit(1)), [], ["source"], ["one"], store, "ranked")
    weighed = ranked.select("source", "source_size", (F.col("before_one") % WEIGHTS + 1).alias("weight"),
                            (MAX_EPOCHS * F.col("source_size")).alias("limit")).withColumn(
        "limit_per_weight", F.col("limit") / F.col("weight"))
    summed, stats = store.write(
        sums_before(weighed, [], ["limit_per_weight", "source"], ["limit", "weight"], store, "weighed"),
        "summed", [F.sum("source_size").alias("size"), F.sum("weight").alias("weight")])
    size, weight = stats["size"] or 0, stats["weight"] or 0
    limited = F.col("limit_per_weight") <= (F.lit(size) - F.col("before_limit")) / (F.lit(weight) - F.col("before_weight"))
    flagged = summed.select("source", "source_size", "weight", "limit", limited.alias("limited"))
    rest = flagged.agg(  # one row
        (F.lit(size) - F.coalesce(F.sum(F.when(F.col("limited"), F.col("limit"))), F.lit(0))).alias("left_size"),
        (F.lit(weight) - F.coalesce(F.sum(F.when(F.col("limited"), F.col("weight"))), F.lit(0))).alias("left_weight"))
    share = F.col("weight") * F.col("left_size") / F.col("left_weight")
    return flagged.crossJoin(F.broadcast(rest)).select(
        "source", "source_size",
        F.when(F.col("limited"), F.col("limit")).otherwise(share).cast("double").alias("target"))


def _key(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", _key(docs, seed).alias("key"), word_count(docs["text"]).alias("size"))


def source_plans(sized: DataFrame, store: RoundStore) -> DataFrame:
    """One row per source: its target and where its last, partial epoch ends.

    Documents are taken ``epochs`` times; those with a key below ``cut_key``
    once more, and of each document at ``cut_key`` another ``cut_words``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets, _ = store.write(source_targets(sizes, store), "targets")
    budget = F.round("target").cast("long")
    plans = targets.select(
        F.col("source").alias("from"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"))
    # Documents with equal keys are copies of one another and share the cut.
    keyed = sized.groupBy("source", "key").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
    summed = sums_before(keyed, ["source"], ["key"], ["words"], store, "keyed")
    ends = (summed.join(plans.select("from", "rest"), F.col("source").eqNullSafe(F.col("from")))
            .filter((F.col("before_words") <= F.col("rest"))
                    & (F.col("rest") < F.col("before_words") + F.col("words")))
            .select(F.col("source").alias("end_of"), F.col("key").alias("cut_key"),
                    F.floor((F.col("rest") - F.col("before_words")) / F.col("copies")).alias("cut_words")))
    plan, _ = store.write(plans.join(ends, F.col("from").eqNullSafe(F.col("end_of")), "left").drop("end_of", "rest"),
                          "plans")
    return plan


def _planned(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``rows`` (with source and key) with ``times`` taken whole and ``part``: words of one more copy."""
    joined = rows.join(plans, F.col("source").eqNullSafe(F.col("from")))
    return (joined.withColumn("times", F.col("epochs") + F.coalesce((F.col("key") < F.col("cut_key")).cast("int"), F.lit(0)))
            .withColumn("part", F.when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)))


def mixture_shares(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)``: one row per document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``size`` counts the words of the text (null: 0), ``taken`` the
    words that the mix takes from it, repeats counted. The words taken from a
    source add up to its target, rounded; where the last document taken has
    exact copies, they share its part, at most one word less each. A null
    source is a source of its own. Equal seeds give equal mixes.
    """
    store = RoundStore(docs.sparkSession, "mixture")
    sized, _ = store.write(_sized(docs, seed), "sizes")
    return _planned(sized, source_plans(sized, store)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("times") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns.

    Of the last document of a source, the copy that goes over the budget is
    cut after its last word within it; ``n_chars``, where there is such a
    column, is set to the length of the cut text.
    """
    store = RoundStore(docs.sparkSession, "mixture")
    sized, _ = store.write(_sized(docs, seed), "sizes")
    row = spare_name(docs, "row")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(row),
                       docs["source"].alias("source"), _key(docs, seed).alias("key"))
    text = F.col(row)["text"]
    start = F.array_join(F.slice(F.split(text, AFTER_WORD), 1, F.greatest(F.col("part"), F.lit(1)).cast("int")), "")
    texts = F.concat(F.array_repeat(text, F.col("times").cast("int")),
                     F.when(F.col("part") > 0, F.array(start)).otherwise(F.array().cast("array<string>")))
    taken = _planned(rows, source_plans(sized, store)).select(row, F.explode(texts).alias("taken_text"))
    changed = {"text": F.col("taken_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("taken_text").eqNullSafe(text), F.col(row)["n_chars"]).otherwise(
            F.char_length("taken_text")).cast(docs.schema["n_chars"].dataType)
    return taken.select(*[changed.get(c, F.col(row)[c]).alias(c) for c in docs.columns])
