"""Hard negatives for contrastive training, found with an anchor spanning tree.

For each anchor and each of its positives, its nearest rows of the same label,
the hard negatives are the best rows of other labels whose score lies within a
band below the positive's.  Scores are inner products of integer vectors.

Anchors come in blocks, each joined by a minimum spanning tree.  The score of a
row with an anchor differs from its score with the parent anchor by at most the
length of the edge times the row's norm.  These bounds pass from parent to
child, and a row is scored again only where they overlap a band that counts.
Spark pairs each block of anchors with each block of rows, and merges what the
pairs of blocks found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.tables import drop_saved, save
from tilewatch.llm.vectors import longest, matrix

POSITIVE = "anchor_id long, positive_id long, score long"
NEGATIVE = "anchor_id long, positive_id long, negative_id long, positive_score long, score long"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the root's parent is -1."""
    best, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    best[:1] = 0.0
    left, tree = np.ones(len(points), bool), []
    for _ in range(len(points)):
        at = int(np.argmin(np.where(left, best, np.inf)))
        left[at] = False
        tree.append((at, int(parent[at]), float(best[at])))
        apart = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = left & (apart < best)
        best[closer], parent[closer] = apart[closer], at
    return tree


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; they must fit 64 bits."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * len(anchor)
    if largest < 2 ** 53:  # so doubles hold every sum exactly
        return vectors.astype(float, copy=False) @ anchor.astype(float, copy=False)
    return np.array([sum(int(x) * int(y) for x, y in zip(row, anchor, strict=True)) for row in vectors], np.int64)


def bounded_scores(anchors: np.ndarray, vectors: np.ndarray, overlaps: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor in tree order with the rows of ``vectors`` that count for it, and their scores.

    ``overlaps(anchor, low, high)`` tells by bounds of all scores which rows
    count.  Only those are scored; the others hand their bounds on.
    """
    anchors, vectors = anchors.astype(float), vectors.astype(float)
    norms = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-9)
    tree, bounds = spanning_tree(anchors), {}
    children = np.bincount([parent + 1 for _, parent, _ in tree], minlength=len(tree) + 1)
    for anchor, parent, edge in tree:
        if parent < 0:
            low, high = np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf)
            rows = np.arange(len(vectors))
        else:
            reach = edge * (1 + 1e-9) * norms
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent + 1] -= 1
            if not children[parent + 1]:
                del bounds[parent]
            rows = np.flatnonzero(overlaps(anchor, low, high))
        scores = _scores(vectors if len(rows) == len(vectors) else vectors[rows], anchors[anchor])
        low[rows] = high[rows] = scores.astype(float)
        if children[anchor + 1]:
            bounds[anchor] = low, high
        counts = overlaps(anchor, low, high)[rows]
        yield anchor, rows[counts], scores[counts]


def _kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th largest value, or minus infinity if there are fewer."""
    return float(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors: the first three columns."""
    return table.column(0).to_numpy(), table.column(1).to_numpy(), matrix(table.column(2), width)


def best_positives(anchors: tuple, rows: tuple, k: int) -> tuple[list, list, list]:
    """(anchor id, row id, score) of each anchor's ``k`` best other rows of its label."""
    (anchor_ids, anchor_labels, points), (ids, labels, vectors) = anchors, rows

    def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
        return same & (high >= _kth(low[same], k))

    found: tuple[list, list, list] = ([], [], [])
    for anchor, at, scores in bounded_scores(points, vectors, overlaps):
        first = _first(scores, ids[at], k)
        for column, values in zip(found, ([anchor_ids[anchor]] * len(first), ids[at[first]], scores[first]), strict=True):
            column.extend(int(x) for x in values)
    return found


def best_negatives(anchors: tuple, wanted: list[list[tuple[int, int]]], rows: tuple, k: int,
                   band: tuple[int, int]) -> tuple[list, ...]:
    """(anchor id, positive id, row id, positive score, score) of the ``k`` best rows of other
    labels for each of the ``wanted`` positives (id, score) of each anchor, with a score between
    the percentages ``band`` of the positive's."""
    (anchor_ids, anchor_labels, points), (ids, labels, vectors) = anchors, rows
    windows = [[(-(-band[0] * score // 100), band[1] * score // 100) for _, score in own] for own in wanted]

    def overlaps(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other, counts = labels != anchor_labels[anchor], np.zeros(len(ids), bool)
        for least, most in windows[anchor]:
            sure = other & (low >= least) & (high <= most)
            counts |= other & (low <= most) & (high >= max(least, _kth(low[sure], k)))
        return counts

    found: tuple[list, ...] = ([], [], [], [], [])
    for anchor, at, scores in bounded_scores(points, vectors, overlaps):
        for (positive, score), (least, most) in zip(wanted[anchor], windows[anchor], strict=True):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            first = inside[_first(scores[inside], ids[at[inside]], k)]
            columns = ([anchor_ids[anchor]] * len(first), [positive] * len(first), ids[at[first]], [score] * len(first), scores[first])
            for column, values in zip(found, columns, strict=True):
                column.extend(int(x) for x in values)
    return found


def _top(found: DataFrame, keys: list[str], row: str, k: int) -> DataFrame:
    """The ``k`` best of each key with their ``rank``; ties go to the smaller ``row``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
                   anchor_block: int = 1024, row_block: int = 2048) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id`` and ``label``, both long, and ``vector``, a list of
    long without nulls; rows with a null in any of them take no part, and
    components that a vector lacks are 0.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the ``negatives`` best
    rows of other labels are returned whose score lies between the percentages
    ``band`` of the positive's.  Higher scores come first, ties by smaller
    ``vec_id``.  Of rows with the same ``vec_id``, the one with the smallest label
    and vector counts.
    """
    rows = rows.where("vec_id is not null and label is not null and vector is not null").select(
        "vec_id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"), is_anchor.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.bool_or("asks").alias("asks")).select("vec_id", "row.*", "asks")
    rows = save(rows, "negatives-rows")
    n, asks = rows.agg(F.count("*"), F.count_if("asks")).first()
    width = longest(rows, "vector")
    n_rows, n_asks = max(1, -(-n // row_block)), max(1, -(-asks // anchor_block))

    # Both sides of a pair need keys of the same types: Spark hashes an int and a long of one value differently.
    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def copies(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    given = rows.select(F.col("vec_id").alias("row_id"), F.col("label").alias("row_label"), F.col("vector").alias("row_vector"),
                        block(n_rows).alias("q"), copies(n_asks).alias("p"))

    def pair(anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
        """What ``search`` finds in each block of rows for each block of anchors."""
        names = [column.split()[0] for column in schema.split(", ")]

        def compare(asking: pa.Table, rows: pa.Table) -> pa.Table:
            columns = search(asking, _unpack(rows, width)) if asking.num_rows and rows.num_rows else [[]] * len(names)
            return pa.table([pa.array(x, pa.int64()) for x in columns], names)

        dealt = anchors.withColumn("i", block(n_asks)).withColumn("j", copies(n_rows))
        return dealt.groupBy("i", "j").cogroup(given.groupBy("p", "q")).applyInArrow(compare, schema)

    anchors = rows.where("asks").select("vec_id", "label", "vector")
    found = pair(anchors, lambda asking, rows: best_positives(_unpack(asking, width), rows, positives), POSITIVE)
    found = save(_top(found, ["anchor_id"], "positive_id", positives), "positives")
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("wanted"))

    def search_negatives(asking: pa.Table, rows: tuple) -> tuple[list, ...]:
        wanted = [[(x["positive_id"], x["score"]) for x in own] for own in asking.column("wanted").to_pylist()]
        return best_negatives(_unpack(asking, width), wanted, rows, negatives, band)

    result = _top(pair(anchors.join(wanted, "vec_id"), search_negatives, NEGATIVE), ["anchor_id", "positive_id"], "negative_id", negatives)
    result = save(result.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                                "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
    drop_saved(rows, found)
    return result
