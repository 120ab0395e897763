"""Documents whose word n-gram sets are similar: an exact Jaccard join by token-combination prefixes.

All n-grams have one order, rare ones first.  Two similar sets share one of
their first n-grams, so only a short prefix of each set is indexed.  A rare
n-gram is indexed alone.  Frequent ones, such as those of a passage that many
documents hold, say little alone: prefixes are extended, frequent n-grams are
dealt into classes, and pairs within a class are indexed, of which similar sets
without a common rare n-gram must share one.  Documents that meet in the index
are verified on their whole sets.

A group of near copies is not compared pair by pair.  Each index entry's most
central document is verified with the others first; only documents that this
leaves in different components are compared with each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.components import connected_components
from tilewatch.llm.tables import drop_saved, save
from tilewatch.llm.words import find_words, hash_windows, hash_words, mix, text_blocks

#: N-grams that are told apart as frequent: the most frequent ones of the corpus, which every task gets.
FREQUENT = 1 << 18
#: Bytes of text whose n-grams a task hashes at once; hashing takes some twenty times as much memory.
HASHED_TOGETHER = 2 << 20
#: Documents of a chunk that a task compares with another chunk, at most.
COMPARED_TOGETHER = 1 << 10
_SEED = np.uint64(0x8EBC6AF09C88C6E3)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct hashed word n-grams, ascending; A-Z count as lower case.

    A text of fewer words is one n-gram; one without words has none.
    """
    words = find_words(texts, lower=True)
    hashes = hash_words(words)
    windows, sets = hash_windows(hashes, n), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            sets.append(np.unique(windows[a:b - n + 1]))
        else:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mix(whole, hashes[i:i + 1])
            sets.append(whole[:b - a])
    return sets


def frequent_ngrams(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, ascending, and the documents that hold each.

    Tasks send n-grams that occur in two documents of a block at least, so
    counts are slightly low; they only serve to order n-grams.
    """
    def count(batches):
        for block in text_blocks(batches):
            grams, times = np.unique(np.concatenate(ngram_sets(block.column("text"), n)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams[times > 1].view(np.int64)), pa.array(times[times > 1])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    grams, times = rows.column("gram").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(grams)
    return grams[order], times[order]


def index_entries(grams: np.ndarray, times: np.ndarray, percent: int, frequent_from: int = 16) -> np.ndarray:
    """Index entries of one set; ``times`` orders its n-grams (0 for rare ones)."""
    order = np.lexsort((grams, times))
    size = len(grams)
    prefix = size - (percent * size + 99) // 100 + 1
    first = order[:prefix]
    out = [grams[first[times[first] < frequent_from]]]
    # Sets of similar size must agree on the number of classes: a power of two, both where the size is near a step.
    steps = {1 << int(max(1.0, (100 - percent) / 100 * s)).bit_length() - 1 for s in (size * percent / 100, size, size * 100 / percent)}
    for classes in sorted(steps):
        some = order[:prefix + classes]
        some = np.sort(grams[some[times[some] >= frequent_from]])
        own = some % np.uint64(classes)
        by_class = np.argsort(own, kind="stable")
        for members in np.split(some[by_class], np.flatnonzero(np.diff(own[by_class])) + 1):
            if len(members) > 1:
                a, b = np.array(list(combinations(members.tolist(), 2)), np.uint64).T
                out.append(mix(mix(a, b), np.full(len(a), classes, np.uint64)))
    return np.concatenate(out)


def verify(pairs: DataFrame, texts: DataFrame, n: int, percent: int, salts: int = 32) -> DataFrame:
    """The ``pairs`` (``a, b``) whose whole sets are similar.

    Texts are sorted by ``a``, its own first, and stream past: a task holds one
    set and compares the next ones with it, however many they are.
    """
    pairs = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(salts)).cast("int"))
    own = pairs.select("a", "salt").distinct().join(texts, F.col("a") == F.col("doc_id")).select(
        "a", "salt", F.lit(None).cast("long").alias("b"), "text")
    other = pairs.join(texts, F.col("b") == F.col("doc_id")).select("a", "salt", "b", "text")
    rows = own.union(other).repartition("a", "salt").sortWithinPartitions("a", "salt", F.asc_nulls_first("b"))

    def compare(batches):
        held = np.zeros(0, np.uint64)
        for block in text_blocks(batches, limit=HASHED_TOGETHER):
            links = []
            for a, b, grams in zip(block.column("a").to_pylist(), block.column("b").to_pylist(), ngram_sets(block.column("text"), n), strict=True):
                if b is None:
                    held = grams
                    continue
                at = np.minimum(np.searchsorted(held, grams), len(held) - 1)
                both = int((held[at] == grams).sum())
                if 100 * both >= percent * (len(held) + len(grams) - both):
                    links.append((a, b))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def compare_members(members: DataFrame, texts: DataFrame, n: int, percent: int, chunk: int = 1 << 18) -> DataFrame:
    """Links among the documents that met the same hub, where the hub's own links don't settle them.

    ``members`` has ``hub, doc_id, size, open``; ``open`` is 1 for documents not
    yet linked with their hub.  A hub's members form chunks of about ``chunk``
    n-grams and at most ``COMPARED_TOGETHER`` documents.  Every chunk of open
    documents is compared with every chunk, two in a task; of the links it finds
    a task returns a spanning forest.
    """
    # Sorted by size, documents beyond a gap wider than similar sets can have need no comparison.
    by_size = Window.partitionBy("hub").orderBy("size", "doc_id")
    gap = (F.lag("size").over(by_size) * 100 < F.col("size") * percent).cast("int")
    members = members.withColumn("gap", gap).withColumn("run", F.coalesce(F.sum("gap").over(by_size), F.lit(0)))
    by_hub = Window.partitionBy("hub", "run")
    members = members.withColumn("n", F.count_if(F.col("doc_id") != F.col("hub")).over(by_hub)).withColumn(
        "n_open", F.sum("open").over(by_hub)).where("n_open > 0 and n > 1")
    before = Window.partitionBy("hub", "run", "open").orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # Documents are compared in a square of bits, so a chunk also holds few where they are short.
    weight = F.greatest("size", F.lit(max(1, chunk // COMPARED_TOGETHER)))
    members = members.withColumn("chunk", F.floor(F.sum(weight).over(before) / chunk).cast("int"))
    last = F.max(F.when(F.col("open") == 1, F.col("chunk"))).over(by_hub)
    closed = F.max(F.when(F.col("open") == 0, F.col("chunk"))).over(by_hub)
    members = members.withColumn("last", last).withColumn("closed", F.coalesce(closed, F.lit(-1)))
    # An open chunk meets all chunks, another one the open chunks; a cell is named by its two chunks in order.
    own = F.when(F.col("open") == 1, F.col("chunk")).otherwise(-1 - F.col("chunk"))
    others = F.when(F.col("open") == 1, F.sequence(-1 - F.col("closed"), F.col("last"))).otherwise(F.sequence(F.lit(0), F.col("last")))
    cells = members.select("hub", "run", "doc_id", "size", "open", own.alias("own"), F.explode(others).alias("other"))
    cells = cells.select("hub", "run", "doc_id", "size", "open", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    cell_of = ["hub", "run", "i", "j"]

    def measure(batches):
        for block in text_blocks(batches, limit=HASHED_TOGETHER):
            rows = [count_buckets(x) for x in ngram_sets(block.column("text"), n)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "buckets"])

    def choose(cell: pa.Table) -> pa.Table:
        rows = [cell.column(c).to_numpy(zero_copy_only=False) for c in ("size", "open", "buckets")]
        return cell.filter(pa.array(may_link(*rows, percent))).select([*cell_of, "doc_id"])

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        forest = similar_forest(ngram_sets(cell.column("text").combine_chunks(), n), percent)
        at = np.flatnonzero(forest != np.arange(len(ids)))
        return pa.table({"a": ids[at], "b": ids[forest[at]]})

    buckets = texts.mapInArrow(measure, "doc_id long, buckets binary")
    chosen = cells.join(buckets, "doc_id").groupBy(*cell_of).applyInArrow(choose, "hub long, run long, i int, j int, doc_id long")
    return save(chosen, "chosen-members").join(texts, "doc_id").groupBy(*cell_of).applyInArrow(compare, "a long, b long")


def count_buckets(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each of some buckets, about one for four; empty if a count needs over a byte."""
    buckets = 1 << max(4, (len(grams) // 4).bit_length())
    counts = np.bincount((grams % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_link(sizes: np.ndarray, opens: np.ndarray, buckets: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one, one of the two being open.

    Two sets have at most the smaller count of each bucket in common.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, opens, buckets = sizes[order], opens[order], [np.frombuffer(buckets[i], np.uint8).astype(np.int32) for i in order]
    out = np.zeros(len(sizes), bool)
    ends = np.searchsorted(sizes * percent, sizes * 100, "right")
    for i, own in enumerate(buckets):
        for length in {len(x) for x in buckets[i + 1:ends[i]]}:
            at = np.array([j for j in range(i + 1, ends[i]) if len(buckets[j]) == length and (opens[i] or opens[j])], int)
            if not len(at):
                continue
            both = np.full(len(at), sizes[i])
            if length and len(own):
                width = min(length, len(own))  # larger counts fold to fewer buckets
                others = np.stack([buckets[j] for j in at]).reshape(len(at), -1, width).sum(axis=1)
                both = np.minimum(others, own.reshape(-1, width).sum(axis=0)).sum(axis=1)
            near = both * (100 + percent) >= percent * (sizes[i] + sizes[at])
            out[at[near]] = True
            out[i] |= near.any()
    return out[np.argsort(order)]


def similar_forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is linked with, directly or through others."""
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    number = np.cumsum(times > 1) - 1
    rows, gram = rows[shared], number[gram[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order, total = np.argsort(gram, kind="stable"), int((times > 1).sum())
    rows, gram = rows[order], gram[order]
    width = max(1, min(total, (1 << 22) // len(sets)))
    for first in range(0, total, width):
        a, b = np.searchsorted(gram, (first, first + width))
        holds = np.zeros((len(sets), width), np.float32)
        holds[rows[a:b], gram[a:b] - first] = 1
        both += holds @ holds.T
    linked = np.eye(len(sets), dtype=bool)
    # Some rows at a time, as wider numbers take many times the memory of the result.
    parts = [slice(at, at + width) for width in [max(1, (1 << 20) // len(sets))] for at in range(0, len(sets), width)]
    for some in parts:
        linked[some] |= (100 + percent) * both[some].astype(float) >= percent * (sizes[some, None] + sizes)
    label = np.arange(len(sets))
    while True:
        new = np.concatenate([np.where(linked[some], label, len(sets)).min(axis=1) for some in parts])
        if (new == label).all():
            return label
        label = new


def similar_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by similar sets, directly or through others.

    Two documents link when their sets' intersection is at least ``percent``
    per cent of their union.  ``component_id`` is the smallest ``doc_id``
    reachable.  Null and empty texts have no n-grams and link with nothing.
    Repeated rows are copies of each other.  No link is lost.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs.where("text is not null"), n))

    def index(batches):
        known, times = frequent.value
        for block in text_blocks(batches, limit=HASHED_TOGETHER):
            sets = ngram_sets(block.column("text"), n)
            entries, rare = [], []
            for grams in sets:
                count = np.zeros(len(grams), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    count = np.where(known[at] == grams, times[at], 0)
                entries.append(index_entries(grams, count, percent).view(np.int64) if len(grams) else np.zeros(0, np.int64))
                rare.append(int((count == 0).sum()))
            sums = [(int(x.sum(dtype=np.uint64).view(np.int64)), int(mix(x, x ^ _SEED).sum(dtype=np.uint64).view(np.int64))) for x in sets]
            ends = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([s[0] for s in sums]), pa.array([s[1] for s in sums]),
                 pa.array(rare, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(entries)))],
                ["doc_id", "size", "x", "y", "rare", "entries"])

    sets = save(docs.mapInArrow(index, "doc_id long, size long, x long, y long, rare long, entries array<long>"), "ngram-sets")
    equal = save(sets.where("size > 0").groupBy("x", "y", "size").agg(F.min("doc_id").alias("first")), "equal-sets")
    entries = sets.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "size", "rare", F.explode("entries").alias("entry"))
    by_entry = Window.partitionBy("entry")
    met = entries.withColumn("hub", F.min(F.struct("rare", "doc_id", "size")).over(by_entry)).withColumn("n", F.count("*").over(by_entry))
    met = save(met.where("n > 1").select("doc_id", "size", "hub").distinct(), "index-meetings")
    near = (F.col("size") * 100 >= F.col("hub.size") * percent) & (F.col("hub.size") * 100 >= F.col("size") * percent)

    texts = save(docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "met-texts")
    first = met.where((F.col("doc_id") != F.col("hub.doc_id")) & near).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
    links = save(verify(first, texts, n, percent), "similar-pairs")
    found = save(connected_components(links), "first-components")

    members = met.select(F.col("hub.doc_id").alias("hub"), "doc_id", "size").join(
        found, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    by_hub = Window.partitionBy("hub")
    members = members.withColumn("with_hub", F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("component"))).over(by_hub)).withColumn(
        "open", (F.col("component") != F.col("with_hub")).cast("int")).drop("with_hub", "node")
    second = save(compare_members(members, texts, n, percent), "more-pairs")
    components = connected_components(links.union(second))

    equal = equal.join(components, F.col("first") == F.col("node"), "left").select("x", "y", "size", F.coalesce("component", "first").alias("component"))
    groups = save(sets.join(equal, ["x", "y", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")), "similar-groups")
    drop_saved(sets, met, texts)
    return groups
