"""Mixing of sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should take it.  Among
all rates that meet a source's target of words, entropy balancing picks those
nearest to one.  They are exponential in the document's size, with one dual
parameter a source, which Newton's method finds from the source's histogram
of sizes.  Rates are then rounded to copies, and the words that rounding adds
or loses are set right on a few documents.
"""

from __future__ import annotations

import math
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.tables import save, with_total_before
from tilewatch.llm.words import WORD, find_words


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by ``weights``; none gets over ``most`` times its size, the excess is shared again by weight."""
    out, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        unit = total / sum(weights[i] for i in open_)
        above = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        for i in above or open_:
            out[i] = float(most * sizes[i]) if above else weights[i] * unit
            total -= out[i]
        open_ = [i for i in open_ if i not in set(above)] if above else []
    return out


def tilt(sizes: np.ndarray, counts: np.ndarray, target: float, most: float) -> float:
    """The dual parameter ``t`` for which rates ``min(most, exp(t * size))`` take ``target`` words.

    Newton steps on the convex dual, kept inside a bracket that each step narrows.
    """
    mass = (sizes * counts).astype(float)
    lo, hi = -700.0 / sizes.min(), math.log(most) / sizes.min()
    if target >= most * mass.sum():
        return hi
    t = 0.0
    for _ in range(200):
        rates = np.exp(np.minimum(t * sizes, math.log(most)))
        gap = float(mass @ rates) - target
        if abs(gap) <= 1e-9 * target:
            break
        lo, hi = (lo, t) if gap > 0 else (t, hi)
        slope = float((mass * sizes * rates)[rates < most].sum())
        t = t - gap / slope if slope > 0 else lo
        if not lo < t < hi:
            t = (lo + hi) / 2
    return t


def mix_sources(docs: DataFrame, weights=(5, 2, 1), total: float = 1.5, most: int = 2, seed: int = 11) -> DataFrame:
    """How much of each document a mix takes: ``doc_id, size, source_size, target, rate, copies, taken``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total`` times all words; none takes more than ``most`` times its own.
    ``taken`` counts words, repeats included: ``copies`` whole copies, and of
    the last one perhaps a part.  A source's ``taken`` adds up to its target.
    Null and empty texts have size 0 and are taken 0 times.  Repeated rows
    count each.  The choice depends on ``doc_id`` and ``seed`` alone, so reruns
    agree.  Source names and totals reach the driver, documents do not.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    rows = save(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
                            size.alias("size")), "document-sizes")
    totals = sorted((tuple(r) for r in rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (not r[0], r[0]))
    sizes = [int(n) for _, n in totals]
    targets = fill_targets(sizes, [w for w, _ in zip(cycle(weights), sizes)], total * sum(sizes), most)
    plan = {s: (n, t) for (s, _), n, t in zip(totals, sizes, targets, strict=True)}

    def balance(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        t = tilt(histogram["size"].to_numpy(float), histogram["n"].to_numpy(float), plan[key[0]][1], most)
        return pd.DataFrame({"source": [key[0]], "tilt": [t]})

    histogram = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    tilts = dict(tuple(r) for r in histogram.groupBy("source").applyInPandas(balance, "source string, tilt double").collect())
    plan = spark.createDataFrame([(s, n, t, tilts.get(s, 0.0)) for s, (n, t) in plan.items()],
                                 "source string, source_size long, target double, tilt double")

    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = rows.join(F.broadcast(plan), "source").withColumn(
        "rate", F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))).otherwise(0.0))
    rows = rows.withColumn("rough", F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long"))
    rough = rows.groupBy("source").agg(F.sum(F.col("rough") * F.col("size")).alias("got"))
    rows = rows.join(F.broadcast(rough), "source").withColumn("short", F.round("target").cast("long") - F.col("got"))
    # Documents give or take what their copies leave open, in a fixed order, until the source meets its target.
    room = F.when(F.col("short") > 0, (most - F.col("rough")) * F.col("size")).otherwise(F.col("rough") * F.col("size"))
    rows = with_total_before(rows.withColumn("room", room), ["source"], "doc_id", F.col("room"), "before")
    change = F.greatest(F.lit(0), F.least("room", F.abs("short") - F.col("before"))) * F.signum("short").cast("long")
    rows = rows.withColumn("taken", (F.col("rough") * F.col("size") + change).cast("long"))
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return rows.select("doc_id", "size", "source_size", "target", "rate", copies.alias("copies"), "taken")


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, the last one cut to the words that are left.

    ``mix`` is the result of ``mix_sources(docs)``; columns stay as they are.
    Rows without a ``doc_id`` are not taken, as nothing tells their parts apart.
    """
    @F.udf("string", useArrow=True)
    def first_words(text: str, n: int):
        if text is None:
            return None
        words = find_words(pa.array([text]))
        return text.encode()[:int(words.ends[n - 1])].decode()

    takes = mix.where("size > 0").groupBy(F.col("doc_id").alias("_of")).agg(F.sort_array(F.collect_list(F.struct("size", "taken", "copies"))).alias("_takes"))
    rows = docs.join(takes.where("size(_takes) = 1"), F.col("doc_id") == F.col("_of")).withColumn("_take", F.get("_takes", F.lit(0)))
    again = takes.where("size(_takes) > 1")
    if not again.isEmpty():  # rows of the same id take their parts in turn, by size
        size = F.regexp_count("text", F.lit(WORD))
        turn = F.row_number().over(Window.partitionBy("_of").orderBy(size, "text"))
        rows = rows.unionByName(docs.where(size > 0).join(again, F.col("doc_id") == F.col("_of")).withColumn("_take", F.get("_takes", turn - 1)))
    rows = rows.where("_take.taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_take.copies")))
    left = F.col("_take.taken") - (F.col("_copy") - 1) * F.col("_take.size")
    part = first_words(F.when(left < F.col("_take.size"), F.col("text")), left.cast("int"))
    return rows.withColumn("text", F.coalesce(part, "text")).select(docs.columns)
