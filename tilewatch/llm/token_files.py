"""Token ids written as ORC files in document order, and read back.

Rows are range-partitioned and sorted by ``doc_id``.  ORC stores the ids with
integer run-length encoding, keeps minimum, maximum and a Bloom filter of
``doc_id`` for each group of rows, and lets Spark read stripes in parallel.  A
look-up of one document therefore skips nearly all of the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewatch.llm.tokens import crc32_of, encoder
from tilewatch.llm.words import text_blocks

FILE_ROW = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, rows_per_group: int = 2000) -> None:
    """Encode ``text`` of every row and write the ids under ``path``.

    A null or empty text is its ``end_id`` alone; a repeated row is written as
    often as it occurs; columns besides ``doc_id`` and ``text`` are ignored.
    Each row also holds how many ids come before it in its part, so that parts
    can be written at once without knowing each other's lengths.
    """
    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            ids, offsets = encoder(tokenizer).encode_closed(block.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(block.num_rows, part, np.int32)), pa.array(offsets[:-1] + before),
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    texts.mapInArrow(encode, FILE_ROW).write.option("compression", "zstd").option(
        "orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", rows_per_group).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    A filter on ``doc_id`` reaches the files and prunes by their statistics.
    Only the parts' totals, one row for each writing task, are broadcast.
    """
    rows = spark.read.schema(FILE_ROW).orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def summarize_tokens(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` of ``read_tokens`` by their crc32 as little-endian unsigned 32-bit integers."""
    def digest(batches):
        for batch in batches:
            ids = batch.column("ids")
            at, flat = np.asarray(ids.offsets), ids.values.to_numpy(zero_copy_only=False)
            crcs = [crc32_of(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
