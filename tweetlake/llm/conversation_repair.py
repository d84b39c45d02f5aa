"""Repair the turn structure of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Turns may be kept, given the other role, deleted or
inserted, each at a price; the cheapest edits are a shortest path through the
turns, with four states for what came last.

The path is found with few cost vectors in memory. A backward pass stores the
cost to the end, by state, only at checkpoints; the forward walk works out one
stretch between two checkpoints again at a time and takes the first letter
among the edits that lie on a shortest path. Long conversations are cut into
blocks, so that one conversation can use many machines: a block first tells
what it costs from each state to each other, these tables give the vector at
every block's end, and then each block walks on its own from every state that
it might be entered in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tweetlake.session import RoundStore

#: Turns in a block, a power of two.
BLOCK = 1 << 14

#: States: start, after the system's, a user's, an assistant's turn. The state after keeping a turn, by its role's initial.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after the only turn that can be inserted, or given a new role, in each state; 2 is a user's turn.
NEXT = (2, 2, 3, 2)
#: Prices of the edits Delete, Insert, Keep and Rerole, and what a truncated turn adds if it stays.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
#: What it costs to complete a conversation after its last turn.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[float, ...]
WALK = StructType([StructField("state", IntegerType()), StructField("edits", ArrayType(StringType())),
                   StructField("given", ArrayType(StringType()))])


def stays(fault: str) -> float:
    """The price of not deleting a turn: blank and duplicate ones (b, d) must go."""
    return {"b": inf, "d": inf, "t": TRUNCATED}.get(fault, 0)


def cost_before(role: str, fault: str, after: Costs) -> Costs:
    """The cost to the end from each state before a turn, given that after it."""
    own, kept = stays(fault), KEPT.get(role, {})
    c = [min(DELETE + after[q], own + REROLE + after[NEXT[q]], own + KEEP + after[kept[q]] if q in kept else inf)
         for q in range(4)]
    c[2], c[3] = min(c[2], INSERT + c[3]), min(c[3], INSERT + c[2])
    return min(c[0], INSERT + c[2]), min(c[1], INSERT + c[2]), c[2], c[3]


def cost_table(roles: str, faults: str) -> list[Costs]:
    """For each state at the end of a block, the cost to get there from each state at its start."""
    table = []
    for end in range(4):
        costs = tuple(0 if q == end else inf for q in range(4))
        for role, fault in zip(reversed(roles), reversed(faults)):
            costs = cost_before(role, fault, costs)
        table.append(costs)
    return table


def cheapest_edits(roles: str, faults: str, end: Costs) -> list[tuple[int, list[str], list[str]]]:
    """For each state at the start: the state at the end, and for each turn the edits and the roles they give.

    Of equally cheap edits those first in ASCII order are taken. ``end`` is the
    cost from each state after the last turn. A turn's edits are those before
    it and its own, as initials. Their roles are u or a for a new one, a dash
    for the turn's own and x for none.
    """
    step = isqrt(len(roles)) + 1
    checkpoints, costs = {}, end
    for i in range(len(roles) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(roles) - 1:
            checkpoints[i // step] = costs
        costs = cost_before(roles[i], faults[i], costs)
    walks = [(q, [], []) for q in range(4)]
    for number in range(len(checkpoints)):
        stretch = range(number * step, min((number + 1) * step, len(roles)))
        vectors = [checkpoints[number]]
        for i in reversed(stretch):
            vectors.append(cost_before(roles[i], faults[i], vectors[-1]))
        for i in stretch:
            before, after = vectors.pop(), vectors[-1]
            own, kept = stays(faults[i]), KEPT.get(roles[i], {})
            for at, (q, edits, given) in enumerate(walks):
                inserted = ""
                while DELETE + after[q] != before[q] and INSERT + before[NEXT[q]] == before[q]:
                    q = NEXT[q]
                    inserted += "-sua"[q]
                if DELETE + after[q] == before[q]:
                    edit, role = "D", "x"
                elif q in kept and own + KEEP + after[kept[q]] == before[q]:
                    edit, role, q = "K", "-", kept[q]
                else:
                    edit, role, q = "R", "-sua"[NEXT[q]], NEXT[q]
                edits.append("I" * len(inserted) + edit)
                given.append(inserted + role)
                walks[at] = (q, edits, given)
    return walks


@F.pandas_udf(ArrayType(DoubleType()))
def cost_tables(roles: pd.Series, faults: pd.Series) -> pd.Series:
    """``cost_table`` over columns, its rows joined."""
    return pd.Series([np.array(cost_table(r, f), dtype=float).ravel() for r, f in zip(roles, faults)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def costs_between(tables: pd.Series) -> pd.Series:
    """From a conversation's tables in order: the cost to its end at its start and after each block."""
    out = []
    for blocks in tables:
        costs = [np.array(END, dtype=float)]
        for table in reversed(list(blocks)):
            costs.append((np.asarray(table).reshape(4, 4) + costs[-1][:, None]).min(axis=0))
        out.append(costs[::-1])
    return pd.Series(out, dtype=object)


@F.pandas_udf(ArrayType(WALK))
def walks_of(roles: pd.Series, faults: pd.Series, ends: pd.Series) -> pd.Series:
    """``cheapest_edits`` over columns."""
    return pd.Series([[{"state": q, "edits": edits, "given": given} for q, edits, given in cheapest_edits(r, f, tuple(end))]
                      for r, f, end in zip(roles, faults, ends)], dtype=object)


def states_between(exits: Column) -> Column:
    """From each block's exits by entry state: the state at the conversation's start and after each block."""
    return F.aggregate(exits, F.array(F.lit(0)), lambda states, block: F.concat(
        states, F.array(F.element_at(block, F.element_at(states, -1) + 1))))


def ordered_turns(turns: DataFrame, store: RoundStore) -> DataFrame:
    """Turns with ``place``: numbers that rise within a conversation, by one except between tasks."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).select(
        "*", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "hash", "row"]
    return store.write(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")[0]


def turn_faults(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, place, role, fault)``: the role's initial (x for others) and b, d, t or a dash."""
    first = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    seen = rows.select(
        "conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")).alias("visible"), F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z")).alias("ended"))
    return seen.join(first, "place", "left").select(
        "conv_id", "turn", "place", "role",
        F.when(~F.col("visible"), "b").when(F.col("first").isNull(), "d").when(~F.col("ended"), "t").otherwise("-").alias("fault"))


def block_edits(faults: DataFrame, store: RoundStore) -> DataFrame:
    """``(conv_id, first, roles, cost, edits, given)``: one row per block of turns from place ``first`` on.

    ``cost`` is that of the whole conversation. Turns inserted at its end
    follow the edits of its last block's turns as one more element.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "fault")))
    blocks, _ = store.write(
        faults.groupBy("conv_id", F.floor(F.col("place") / BLOCK)).agg(F.min("place").alias("first"), turns.alias("turns"))
        .select("conv_id", "first", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
        .withColumn("table", cost_tables("roles", "faults")), "blocks")

    def by_conversation(df: DataFrame, value: str) -> DataFrame:
        return df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", value))).alias("blocks"))

    def per_block(df: DataFrame, *columns: Column) -> DataFrame:
        return df.select(F.posexplode("blocks.first").alias("at", "first"), "*").select("first", *columns)

    costs = by_conversation(blocks, "table").withColumn("costs", costs_between("blocks.table"))
    walked, _ = store.write(
        blocks.drop("table").join(per_block(costs, F.col("costs")[0][0].cast("long").alias("cost"),
                                            F.col("costs")[F.col("at") + 1].alias("end")), "first")
        .select("conv_id", "first", "roles", "cost", walks_of("roles", "faults", "end").alias("walks")), "walks")
    states = by_conversation(walked.select("conv_id", "first", F.col("walks.state").alias("exits")), "exits").withColumn(
        "states", states_between(F.col("blocks.exits")))
    is_last = F.col("at") == F.size("blocks") - 1
    last = F.when(is_last, F.element_at("states", -1))
    entered = per_block(states, F.col("states")[F.col("at")].alias("state"),
                        F.when(last == 1, "ua").when(last == 2, "a").alias("missing"))
    walk = F.col("walks")[F.col("state")]

    def with_end(done: Column, end: Column) -> Column:
        return F.when(F.col("missing").isNull(), done).otherwise(F.concat(done, F.array(end)))

    return store.write(walked.join(entered, "first").select(
        "conv_id", "first", "roles", "cost", with_end(walk["edits"], F.repeat(F.lit("I"), F.length("missing"))).alias("edits"),
        with_end(walk["given"], F.col("missing")).alias("given")), "edits")[0]


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each conversation lacked and how it was repaired, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``; other columns are ignored. Turns are read by ``turn``, null
    first, then by role and a hash of the text. Null roles and texts count as
    empty ones.

    The first frame has one row per conversation, ``(conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit)``: missing turn numbers; turns
    without a visible character; turns whose role and text stood earlier;
    turns not ending in ``.``, ``!`` or ``?``; neighbours whose roles may not
    follow each other; the price of the repair; and its edits in order as D
    (delete, 2), I (insert an empty turn, 5), K (keep, 0) or R (give the role
    that fits, 1). Blank and duplicate turns are deleted, and truncated ones
    that stay cost 5 more. A turn counts for its first fault only.

    The second has the repaired turns, ``(conv_id, place, step, role, text)``,
    in the order of ``place`` and ``step``.
    """
    store = RoundStore(turns.sparkSession, "conversations")
    rows = ordered_turns(turns, store)
    faults, _ = store.write(turn_faults(rows), "faults")
    edits = block_edits(faults, store)

    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == letter).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))])
    before = F.lag(F.substring("roles", -1, 1)).over(Window.partitionBy("conv_id").orderBy("first"))
    joined = edits.withColumn("roles", F.concat(F.coalesce(before, F.lit("")), "roles"))
    plans = joined.groupBy("conv_id").agg(
        F.sum(F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        F.first("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("first", F.array_join("edits", "").alias("edits"))))["edits"], "").alias("audit"))
    summary = counts.join(plans.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    steps = edits.select("conv_id", "first", F.posexplode(F.arrays_zip("edits", "given")).alias("at", "x")).select(
        "conv_id", (F.col("first") + F.col("at")).alias("place"), F.endswith("x.edits", F.lit("I")).alias("at_end"), "x.given")
    own = rows.select(F.col("place").alias("own"), "role", "text")
    edited = steps.join(own, (F.col("place") == F.col("own")) & ~F.col("at_end"), "left")
    is_own = lambda i: ~F.col("at_end") & (i == F.length("given") - 1)
    repaired = edited.select("conv_id", "place", F.posexplode(F.transform(F.split("given", ""), lambda letter, i: F.struct(
        F.when(letter == "u", "user").when(letter == "a", "assistant").when(letter == "-", F.col("role")).alias("role"),
        F.when(is_own(i), F.col("text")).otherwise("").alias("text")))).alias("step", "x")).filter("x.role is not null")
    return summary, repaired.select("conv_id", "place", "step", "x.role", "x.text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, by ``place`` and ``step``.

    A conversation is read turn by turn, so its length does not matter.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, schema = None, None, None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("sha256", pa.string())])
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if sha is None or conv_id != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv_id, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(column, type=field.type) for column, field in zip(zip(*done), schema)]
                                             if done else [pa.array([], type=field.type) for field in schema], schema=schema)
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], type=field.type) for x, field in zip((current, sha.hexdigest()), schema)],
                                             schema=schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(digest, f"conv_id {id_type}, sha256 string"))
