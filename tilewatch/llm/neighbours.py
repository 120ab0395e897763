"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and sorted along several Hilbert
curves, each over another projection and shift.  Spark partitions each curve
by ranges of its key; a query is compared with the vectors in the windows
around its place, and the curves' results are merged and ranked again.

Neighbours that no curve brings near remain unseen, which is common where
vectors have no structure.  An exact pass therefore compares queries with all
vectors in blocks and returns only what beats the neighbours already found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.functions.curves import hilbert_keys
from tilewatch.llm.tables import save

FOUND = "query_id long, vec_id long, score double"


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(queries, query_ids, vectors, ids, k, least=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest of unit ``vectors``, ties to the smaller id; those under ``least`` are left out."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    rough = np.round(queries @ vectors.T, 12)  # equal vectors tie whatever their place in the product
    rough[ids[None, :] == query_ids[:, None]] = -np.inf
    at = np.argsort(-rough, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(queries)), at.shape[1])
    at = at.ravel()
    keep = rough[rows, at] >= (-2.0 if least is None else least[rows] - 1e-9)
    return query_ids[rows[keep]], ids[at[keep]], (queries[rows[keep]] * vectors[at[keep]]).sum(axis=1)


def _found(parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query, k: int = 5, curves: int = 8, dims: int = 6, window: int = 1024, exact: bool = True,
            block: int = 8192, seed: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest others by cosine of every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, zero
    or hold null or non-finite components take no part; shorter ones count as
    if filled up with zeros.  Ties go to the smaller ``vec_id``; equal vectors are all
    candidates.  Rows with a query's own ``vec_id`` are not its neighbours.
    ``exact`` adds the pass over all vectors in blocks of ``block`` rows.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)").withColumn("norm", norm)
    rows = rows.where("norm > 0 and norm < double('infinity')").select(
        "vec_id", F.transform("embedding", lambda x: x / F.col("norm")).alias("unit"), is_query.alias("asks"))
    rows = save(rows, "unit-vectors")
    size = rows.agg(F.max(F.size("unit")), F.count("*"), F.count_if("asks"), F.min(F.size("unit"))).first()
    if not size[1]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if size[3] < size[0]:
        rows = rows.withColumn("unit", F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(size[0]) - F.size("unit"))))
    random = np.random.default_rng(seed)
    dims = min(dims, size[0])
    maps = [np.linalg.qr(random.normal(size=(size[0], dims)))[0] for _ in range(curves)]
    shifts = random.uniform(0, 1, (curves, dims))
    bits = 60 // dims

    def place(batches):
        for batch in batches:
            units = _matrix(batch.column("unit"))
            for c in range(curves if len(units) else 0):
                # A unit vector's projections mostly lie within three standard deviations of 0.
                cells = (units @ maps[c] * np.sqrt(size[0]) / 8 + 0.5 + shifts[c]) / 2 * (1 << bits)
                keys = hilbert_keys(np.clip(cells, 0, (1 << bits) - 1), bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(units), c, np.int32)), pa.array(keys), *batch.columns], ["curve", "key", *batch.schema.names])

    def search(batches):
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, window):
                own = batch.slice(at, window)
                own = (own.column("curve").to_numpy(), own.column("vec_id").to_numpy(), _matrix(own.column("unit")), own.column("asks").to_numpy(zero_copy_only=False))
                both = own if held is None else tuple(np.concatenate(x) for x in zip(held, own, strict=True))
                parts = []
                for c in np.unique(both[0]):
                    here = both[0] == c
                    asks = here & both[3]
                    parts.append(_best(both[2][asks], both[1][asks], both[2][here], both[1][here], k))
                yield _found(parts)
                held = own

    keyed = rows.mapInArrow(place, "curve int, key long, vec_id long, unit array<double>, asks boolean")
    found = keyed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "vec_id").mapInArrow(search, FOUND)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def top(pairs: DataFrame) -> DataFrame:
        return pairs.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)

    found = save(top(found), "curve-neighbours")
    if exact:
        least = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
        n_query, n_data = (max(1, -(-n // block)) for n in (size[2], size[1]))
        queries = rows.where("asks").join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").select(
            "vec_id", "unit", F.coalesce("least", F.lit(-2.0)).alias("least"), F.pmod(F.xxhash64("vec_id"), F.lit(n_query)).alias("i"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_data - 1).cast("long"))).alias("j"))
        data = rows.select(F.col("vec_id").alias("id"), F.col("unit").alias("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(n_data)).alias("q"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query - 1).cast("long"))).alias("p"))

        def compare(asks: pa.Table, given: pa.Table) -> pa.Table:
            if not asks.num_rows or not given.num_rows:
                return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
            units, ids, given_units, given_ids = _matrix(asks.column("unit")), asks.column("vec_id").to_numpy(), _matrix(given.column("vector")), given.column("id").to_numpy()
            least = asks.column("least").to_numpy()
            parts = [_best(units[a:a + 256], ids[a:a + 256], given_units, given_ids, k, least[a:a + 256]) for a in range(0, len(ids), 256)]
            return pa.Table.from_batches([_found(parts)])

        better = queries.groupBy("i", "j").cogroup(data.groupBy("p", "q")).applyInArrow(compare, FOUND)
        found = top(found.select("query_id", "vec_id", "score").union(better))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
