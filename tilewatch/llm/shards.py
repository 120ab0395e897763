"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form groups that stay together.  Groups, largest
first, go to the open shard whose remaining room fits them most tightly, and
the capacity is the smallest for which the given number of shards suffices.
Only groups that matter for the balance are placed one by one; small ones are
dealt into bundles first, so the driver never sees more than a fixed number of
items for each shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.tables import save, with_total_before


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, given in falling order; ``room`` is kept sorted, so the tightest fit is one search."""
    room, out, bins = [], [], 0
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b, bins = capacity, bins, bins + 1
        out.append(b)
        insort(room, (left - size, b))
    return out


def balance(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, given in falling order, with near-equal sums.

    A size above the fair share of what is left gets a shard of its own.
    """
    alone, left = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, n = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    fair, slack = -(-left // n), 0
    while max(placed := best_fit(rest, max(fair + slack, rest[0]))) >= n:
        slack = slack * 2 or max(1, fair // 100_000)
    low = slack // 2
    while slack - low > max(1, fair // 100_000):  # doubling may have gone too far
        middle = (low + slack) // 2
        if max(tighter := best_fit(rest, max(fair + middle, rest[0]))) >= n:
            low = middle
        else:
            slack, placed = middle, tighter
    return [*range(alone), *(alone + b for b in placed)]


def assign_shards(docs: DataFrame, shards: int = 40, grain: int = 256) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: shards of near-equal bytes.

    A row's size is its text's UTF-8 bytes plus 16.  Rows with equal texts
    share a shard, null texts being equal too; only a group larger than a
    shard's fair share is split, into parts of about an eighth of it, since no
    shard could hold it.  ``grain`` is the number of items of the
    average shard.  ``slot`` counts a shard's rows from 0.  Repeated rows count
    each; an empty table gives no rows; other columns are ignored.
    """
    spark, text = docs.sparkSession, F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    rows = save(docs.select(F.col("doc_id").cast("long"), size.alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                            F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    unit = max(1, total // (shards * grain))
    groups = rows.groupBy("a", "b").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where(F.col("bytes") >= unit)
    eighth = max(1, total // (8 * shards))
    large = {(a, b): min(n, size // eighth) if size * shards > total else 1 for a, b, size, n in groups.collect()}  # at most one a unit
    parts = spark.createDataFrame([(*k, n) for k, n in large.items()], "a long, b long, parts long")
    rows = rows.join(F.broadcast(parts), ["a", "b"], "left")
    bundle = F.when(F.col("parts").isNull(), F.pmod("a", F.lit(shards * grain))).otherwise(F.pmod(F.xxhash64("doc_id"), "parts"))
    rows = rows.withColumn("bundle", bundle).withColumn("a", F.when(F.col("parts").isNotNull(), F.col("a")).otherwise(0)).withColumn(
        "b", F.when(F.col("parts").isNotNull(), F.col("b")).otherwise(0))
    items = [tuple(r) for r in rows.groupBy("a", "b", "bundle").agg(F.sum("size").alias("bytes")).collect()]
    items.sort(key=lambda r: (-r[3], r))
    placed = balance([r[3] for r in items], shards) if items else []
    plan = spark.createDataFrame([(*r[:3], s) for r, s in zip(items, placed, strict=True)], "a long, b long, bundle long, shard int")
    rows = rows.join(F.broadcast(plan), ["a", "b", "bundle"]).select("doc_id", "size", "text_crc32", "shard")
    return with_total_before(rows, ["shard"], "doc_id", 1, "slot")
