"""Packing of documents into token sequences of one length, by cutting-stock column generation.

Documents are cut into whole sequences and a tail each.  The tails' lengths
form a histogram of bounded size, for which a linear program chooses patterns
(which tail lengths share a sequence) that waste little.  A knapsack dynamic
program prices new patterns until none helps.  Patterns used a whole number of
times are dealt to the ranked tails by Spark; the few tails left by rounding
are joined end to end and cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.tables import save, with_total_before
from tilewatch.llm.tokens import crc32_of, encoder
from tilewatch.llm.words import text_blocks

#: Bytes of text that a task encodes at once; words and ids take some ten times as much memory.
ENCODED_TOGETHER = 2 << 20

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def price(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack: the multiset of sizes within ``capacity`` of greatest value.

    ``values[s]`` is the worth of a piece of size ``s``; the result counts pieces by size.
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = best[room - 1::-1] + values[1:room + 1]
        size = int(worth.argmax())
        best[room], last[room] = max((best[room - 1], 0), (worth[size], size + 1))
    counts, room = np.zeros(capacity + 1, int), capacity
    while room > 0:
        counts[last[room]] += 1
        room -= last[room] or 1
    counts[0] = 0
    return float(best[capacity]), counts


def cutting_stock(demand: np.ndarray, capacity: int, tolerance: float = 1e-6) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many times to use each, for ``demand[s]`` pieces of each size ``s``.

    Solves the linear program that covers the demand with fewest sequences by
    the revised simplex method and rounds down, so a few pieces of each size
    may stay uncovered, never the reverse.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    patterns = [np.zeros(capacity + 1, int) for _ in sizes]
    for pattern, size in zip(patterns, sizes, strict=True):
        pattern[size] = capacity // size
    inverse = np.diag([1.0 / (capacity // s) for s in sizes])
    uses = inverse @ demand[sizes].astype(float)
    for _ in range(40 * len(sizes)):
        values = np.full(capacity + 1, -np.inf)
        values[sizes] = inverse.sum(axis=0)
        worth, pattern = price(values, capacity)
        if worth <= 1 + tolerance:
            break
        change = inverse @ pattern[sizes]
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out], patterns[out] = step, pattern
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    return [(p, int(n + 1e-6)) for p, n in zip(patterns, uses, strict=True) if n + 1e-6 >= 1]


def join_rest(rest: list[tuple], length: int, full: float = 0.98) -> list[tuple]:
    """Place the pieces left by rounding: (piece number, start in it, length, sequence, offset).

    Best fit decreasing keeps sequences filled to ``full``; the other pieces
    are joined end to end and cut.  What remains at the end is cut at powers of
    two, since sequences of such lengths need no padding.
    """
    sizes = [r[2] for r in rest]
    open_, bins = [], []
    for i in sorted(range(len(rest)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(open_, (sizes[i], -1))
        room, b = open_.pop(at) if at < len(open_) else (length, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        insort(open_, (room - sizes[i], b))
    out, loose, sequence = [], [], 0
    for items in bins:
        if sum(sizes[i] for i in items) < full * length:
            loose += items
            continue
        offset = 0
        for i in items:
            out.append((i, 0, sizes[i], sequence, offset))
            offset += sizes[i]
        sequence += 1
    left, room, offset = sum(sizes[i] for i in loose), 0, 0
    for i in loose:
        start = 0
        while start < sizes[i]:
            if not room:
                room, offset = (length if left >= length else 1 << left.bit_length() - 1), 0
                sequence += 1
            n = min(room, sizes[i] - start)
            out.append((i, start, n, sequence - 1, offset))
            start, room, offset, left = start + n, room - n, offset + n, left - n
    return out


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, quantum: int = 16) -> DataFrame:
    """One row per piece of a document, with the sequence and offset it goes to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is its ``end_id`` alone.  Every id lies in exactly one piece;
    a repeated row is packed as often as it occurs.  An empty table gives no
    rows.  ``quantum`` is the width of a length class: a sequence wastes half
    of it for each tail it holds, on average.  Only the histogram and the
    pieces left by rounding (at most a few for each class) reach the driver.
    """
    spark = docs.sparkSession

    def measure(batches):
        for block in text_blocks(batches, limit=ENCODED_TOGETHER):
            ids, offsets = encoder(tokenizer).encode_closed(block.column("text"), end_id)
            ids = ids.astype("<u4")
            crcs = [[zlib.crc32(ids[at:min(at + length, to)]) for at in range(a, to, length)]
                    for a, to in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            whole = [zlib.crc32(ids[a:to]) for a, to in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(offsets)), pa.array(whole, pa.int64()),
                 pa.array(crcs, pa.list_(pa.int64()))], ["doc_id", "doc_tokens", "doc_crc", "crcs"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = save(texts.mapInArrow(measure, "doc_id long, doc_tokens long, doc_crc long, crcs array<long>"),
                 "document-tokens")
    full = F.expr(f"doc_tokens div {length}").cast("int")
    tails = sizes.where(f"doc_tokens % {length} > 0").select(
        "doc_id", "doc_tokens", "doc_crc", (full.cast("long") * length).alias("start"),
        (F.col("doc_tokens") % length).alias("length"), F.element_at("crcs", -1).alias("ids_crc32"),
        F.expr(f"cast(ceil((doc_tokens % {length}) / {quantum}) as int)").alias("size"))

    capacity = length // quantum
    demand = np.zeros(capacity + 1, int)
    for size, n in tails.groupBy("size").count().collect():
        demand[size] = n
    slots, covered, sequences = [], np.zeros(capacity + 1, int), 0
    for pattern, times in cutting_stock(demand, capacity):
        for size in np.flatnonzero(pattern).tolist():
            each = int(pattern[size])
            upto = int(min(covered[size] + each * times, demand[size]))
            slots.append((size, int(covered[size]), upto, each, sequences))
            covered[size] = upto
        sequences += times
    slots += [(s, int(covered[s]), int(demand[s]), 0, -1) for s in np.flatnonzero(covered < demand).tolist()]
    slots = spark.createDataFrame(slots, "size int, lo long, hi long, each long, first long")
    ranked = with_total_before(tails, ["size"], "doc_id", 1, "rank")
    dealt = save(ranked.join(F.broadcast(slots), "size").where("rank >= lo and rank < hi"), "dealt-tails")

    rest = sorted(tuple(r) for r in dealt.where("first < 0").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "doc_crc").collect())
    whole, cut = [], {}
    for i, start, n, sequence, offset in join_rest(rest, length):
        doc_id, at, size, crc, tokens, doc_crc = rest[i]
        if n == size:
            whole.append((doc_id, at, n, crc, tokens, sequences + sequence, offset))
        else:
            cut.setdefault((doc_id, doc_crc), []).append((at + start, n, sequences + sequence, offset))
        last = sequence
    sequences += last + 1 if rest else 0

    def cut_again(batches):
        for block in text_blocks(batches, limit=ENCODED_TOGETHER):
            ids, offsets = encoder(tokenizer).encode_closed(block.column("text"), end_id)
            rows = []
            for i, doc_id in enumerate(block.column("doc_id").to_pylist()):
                own = ids[offsets[i]:offsets[i + 1]]
                rows += [(doc_id, start, n, crc32_of(own[start:start + n]), len(own), sequence, offset)
                         for start, n, sequence, offset in cut.get((doc_id, crc32_of(own)), ())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                  "sequence_id", "offset"])

    ids = spark.createDataFrame([(d,) for d in sorted({d for d, _ in cut})], "doc_id long")
    recut = texts.join(F.broadcast(ids), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    recut = recut.mapInArrow(cut_again, PIECE)

    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    packed = dealt.where("first >= 0").withColumn("sequence_id", F.expr("first + (rank - lo) div each"))
    packed = packed.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0)))
    wholes = sizes.where(f"doc_tokens >= {length}").select("doc_id", "doc_tokens", "crcs", full.alias("n"))
    wholes = with_total_before(wholes.withColumn("all", F.lit(0)), ["all"], "doc_id", F.col("n").cast("long"), "before")
    wholes = wholes.select("doc_id", "doc_tokens", "before", F.posexplode(F.slice("crcs", 1, F.col("n"))).alias("i", "ids_crc32"))
    wholes = wholes.select("doc_id", (F.col("i").cast("long") * length).alias("start"), F.lit(length).cast("long").alias("length"),
                           "ids_crc32", "doc_tokens", (F.col("before") + F.col("i") + sequences).alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"))
    names = wholes.columns
    return wholes.unionByName(packed.select(names)).unionByName(
        spark.createDataFrame(whole, PIECE)).unionByName(recut.select(names))
