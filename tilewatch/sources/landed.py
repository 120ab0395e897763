"""Landed tile files by version, so that a batch opens only the files it names.

A *version* is one upload of a file: its path and the time it landed.  Each has a
folder of its own in a store.  Versions that a batch names first are copied
there from the table of all tiles, once; every later read lists their folders.
A batch of very many versions takes one read of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.schemas import TILE

#: A version with more rows is written by several tasks, as several files.
ROWS_PER_FILE = 1_000_000
#: A batch that names more versions reads the table of all tiles instead of so many folders.
MOST_FOLDERS = 500


def version_id(path, landed_at) -> Column:
    """A folder name for one upload of a file; null for null input."""
    return F.sha2(F.concat(F.unix_micros(landed_at).cast("string"), F.lit(" "), F.col(path)), 256)


def _folder(store: str, version: str) -> str:
    return f"{store.rstrip('/')}/version={version}"


def latest_versions(tiles: DataFrame) -> DataFrame:
    """``source_file, landed_at`` of the last upload of each file."""
    return tiles.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def open_versions(tiles: DataFrame, store: str, named: DataFrame) -> DataFrame:
    """The tile rows of the versions (``source_file``, ``landed_at``) in ``named``.

    ``named`` is one batch of files, whose list passes through the driver if it is short.
    ``tiles`` is read for those that the store lacks, and only for their rows.
    Versions without rows give none, and are looked for again next time, as a
    file can land after it was named.
    """
    spark = tiles.sparkSession
    context = spark.sparkContext
    named = named.select("source_file", "landed_at", version_id("source_file", "landed_at").alias("version")).distinct().where("version is not null")
    rows = named.limit(MOST_FOLDERS + 1).collect()
    if len(rows) > MOST_FOLDERS:
        first, last = named.agg(F.min("landed_at"), F.max("landed_at")).first()
        return _rows_of(tiles, named, first, last).select(TILE.names)
    root = context._jvm.org.apache.hadoop.fs.Path(store)
    files = root.getFileSystem(context._jsc.hadoopConfiguration())

    def stored(version: str) -> bool:
        return files.exists(context._jvm.org.apache.hadoop.fs.Path(_folder(store, version)))

    new = [row for row in rows if not stored(row.version)]
    if new:
        _store(tiles, store, spark.createDataFrame(new, "source_file string, landed_at timestamp, version string"), new)
    found = [row.version for row in rows if row not in new or stored(row.version)]
    if not found:
        return spark.createDataFrame([], TILE)
    return spark.read.schema(TILE).parquet(*(_folder(store, version) for version in found))


def announced_tiles(tiles: DataFrame, store: str) -> Callable[[DataFrame], DataFrame]:
    """A function from announced files (``path, event_time``) to their tile rows."""
    def read(entries: DataFrame) -> DataFrame:
        return open_versions(tiles, store, entries.select(F.col("path").alias("source_file"), F.col("event_time").alias("landed_at")))

    return read


def _rows_of(tiles: DataFrame, versions: DataFrame, first, last) -> DataFrame:
    """The tile rows of ``versions``, which landed from ``first`` to ``last``, each with its ``version``."""
    # The range of landing times lets Parquet skip row groups of other days.
    return tiles.where(F.col("landed_at").between(first, last)).select(TILE.names).join(F.broadcast(versions), ["source_file", "landed_at"])


def _store(tiles: DataFrame, store: str, versions: DataFrame, rows: list) -> None:
    """Copy versions into the store; each folder appears whole or not at all."""
    times = [row.landed_at for row in rows]
    named = _rows_of(tiles, versions, min(times), max(times))
    counts = named.groupBy("version").agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("pk_and_model", "geometry"), F.coalesce("parts", F.lit(1)))
    dealt = named.join(counts, "version", "left").repartition(F.col("version"), part)
    (dealt.select(*TILE.names, "version").write.mode("overwrite").partitionBy("version")
        .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(store))
