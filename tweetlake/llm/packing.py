"""Pack tokenized documents into sequences of fixed length with little waste.

Packing is hierarchical. Every task tokenizes its documents and packs them
best-fit: longest first, each into the sequence with the least room that still
takes it. Sequences that come out nearly full are done. The underfull ones
become items themselves and are merged over a tree: groups of them are packed
best-fit again, what is still underfull moves up to fewer groups, until one
group is left. Only a few numbers per underfull sequence travel up the tree;
tokens stay where they were written.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.common import rank_encoding, release_memory, token_ids
from tweetlake.session import RoundStore

#: Tokens that a task holds before it packs them.
BUFFER = 4_000_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers by bin: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        enough = rooms >> lengths[i]
        if enough:
            room = lengths[i] + (enough & -enough).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        by_room[room - lengths[i]].append(b)
        rooms |= 1 << (room - lengths[i])
    return bins


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: the first may be shorter, the others are full."""
    head = length if length <= capacity else length % capacity
    return ([(0, head)] if head else []) + [(at, capacity) for at in range(head, length, capacity)]


def _schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("doc_id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                      ("ids", pa.binary()), ("bin", pa.int64()), ("at", pa.int32()), ("fill", pa.int32())])


def _pack_task(ranks_path: str, end_id: int, capacity: int):
    """Tokenize and pack the documents of one task; one row per piece."""
    def packed(pieces: list[tuple], first_bin: int, schema: pa.Schema) -> tuple[int, pa.RecordBatch]:
        bins = best_fit([p[3] for p in pieces], capacity)
        rows = []
        for number, items in enumerate(bins, first_bin):
            fill, at = sum(pieces[i][3] for i in items), 0
            for i in items:
                rows.append((*pieces[i], number, at, fill))
                at += pieces[i][3]
        return first_bin + len(bins), pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()  # of the tasks that this worker ran before
        encoding = rank_encoding(ranks_path)
        number = TaskContext.get().partitionId() << 36
        pieces, held, schema = [], 0, None
        for batch in batches:
            schema = schema or _schema(batch.schema.field("doc_id").type)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = [*(token_ids(encoding, text) if text else ()), end_id]
                raw = struct.pack(f"<{len(ids)}I", *ids)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    pieces.append((doc_id, piece, start, length, raw[4 * start:4 * (start + length)]))
                held += len(ids)
                if held >= BUFFER:
                    number, rows = packed(pieces, number, schema)
                    yield rows
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces, number, schema)[1]
        pieces = None
        release_memory()

    return run


def merge_underfull(bins: DataFrame, store: RoundStore, count: int, capacity: int,
                    group_size: int = 20_000) -> DataFrame:
    """``(bin, sequence, base)``: where each underfull bin goes, and at which offset.

    ``bins`` has ``bin`` and ``fill``; ``count`` is its number of rows. A bin
    over half full can only take one that is at most half full, and best-fit
    leaves a group at most one of those. So a group hands on that bin and its
    ``spares`` emptiest others; no more of them could find a partner above.
    """
    spares = 32

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        fills = table["fill"].tolist()
        out = []
        for items in best_fit(fills, capacity):
            base, members, bases = 0, [], []
            for i in items:
                members.append(table["members"].iloc[i])
                bases.append(np.asarray(table["bases"].iloc[i]) + base)
                base += fills[i]
            out.append((table["sequence"].iloc[items[0]], base, np.concatenate(members), np.concatenate(bases)))
        packed = pd.DataFrame(out, columns=["sequence", "fill", "members", "bases"])
        packed["open"] = packed["fill"].rank(method="first") <= spares + 1
        return packed

    schema = "sequence long, fill int, members array<long>, bases array<int>, open boolean"
    items = bins.select(F.col("bin").alias("sequence"), "fill", F.array("bin").alias("members"),
                        F.array(F.lit(0)).alias("bases"))
    done, level = [], 0
    while True:
        groups = max(1, math.ceil(count / group_size))
        level += 1
        group = F.pmod(F.xxhash64("sequence", F.lit(level)), F.lit(groups))
        packed, stats = store.write(items.groupBy(group).applyInPandas(pack, schema), f"level-{level}",
                                    [F.count_if("open").alias("open")])
        if groups == 1:
            done.append(packed)
            break
        done.append(packed.filter("not open"))
        items, count = packed.filter("open").drop("open"), stats["open"]
    merged = done[0]
    for part in done[1:]:
        merged = merged.unionByName(part)
    return (merged.select("sequence", F.explode(F.arrays_zip("members", "bases")).alias("x"))
            .select(F.col("x.members").alias("bin"), "sequence", F.col("x.bases").alias("base")))


def pack_documents(docs: DataFrame, ranks_path: str, end_id: int, capacity: int = 1024,
                   min_room: int = 8) -> DataFrame:
    """One row per piece: ``(doc_id, piece, start, length, ids, sequence_id, offset)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Documents longer than ``capacity`` are cut into full
    pieces after a first piece that may be shorter. ``start`` counts the
    document's ids before the piece, ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, and ``offset`` is its place in the
    sequence; sequences have no gaps. Repeated documents are packed each.

    ``ranks_path`` names a tiktoken rank file that every executor can open.
    Sequences with less room than ``min_room`` are not packed further.
    """
    store = RoundStore(docs.sparkSession, "packing")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    underfull = (F.col("at") == 0) & (F.col("fill") <= capacity - min_room)
    pieces, stats = store.write(
        docs.select("doc_id", "text").mapInArrow(
            _pack_task(ranks_path, end_id, capacity),
            f"doc_id {id_type}, piece int, start long, length int, ids binary, bin long, at int, fill int"),
        "pieces", [F.count_if(underfull).alias("underfull")])
    placed = merge_underfull(pieces.filter(underfull).select("bin", "fill"), store, stats["underfull"], capacity)
    columns = ["doc_id", "piece", "start", "length", "ids"]
    full = pieces.filter(F.col("fill") > capacity - min_room).select(
        *columns, F.col("bin").alias("sequence_id"), F.col("at").alias("offset"))
    merged = pieces.filter(F.col("fill") <= capacity - min_room).join(placed, "bin").select(
        *columns, F.col("sequence").alias("sequence_id"), (F.col("at") + F.col("base")).alias("offset"))
    return full.unionByName(merged)
