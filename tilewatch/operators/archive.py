"""An archive of tiles in files that each cover a small area, and lookups in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.functions import bbox as B
from tilewatch.functions.curves import box_place
from tilewatch.operators.publishing import number_rows
from tilewatch.sources.sinks import write_geoparquet, write_parquet


def write_archive(tiles: DataFrame, path: str, rows_per_file: int = 1000) -> DataFrame:
    """Write ``tiles`` under ``path``; returns them as read back, with their ``file``.

    Rows are sorted by the place of their stored box on a space-filling curve
    and cut into full files, the last one excepted; rows without a usable box
    come last.  ``index`` beside the ``files`` holds each file's extent.
    """
    # Rows with equal boxes are told apart by a hash, so that many of them spread over tasks.
    placed = tiles.select("*", box_place("geometry_bbox").alias("_place"), F.xxhash64("source_file", "pk_and_model").alias("_tie"))
    # Kept as sorted: a range partitioning may come out differently when it is computed again.
    ordered = placed.orderBy(F.col("_place").asc_nulls_last(), "_tie").drop("_place", "_tie").checkpoint()
    numbered = number_rows(ordered).withColumn("_file", F.floor(F.col("_idx") / rows_per_file).cast("long")).drop("_idx")
    write_geoparquet(numbered.repartition("_file"), f"{path}/files", file_col="_file")
    written = tiles.sparkSession.read.schema(tiles.schema).parquet(f"{path}/files").withColumn("file", F.col("_metadata.file_path"))
    box = F.when(B.usable("geometry_bbox"), F.col("geometry_bbox"))
    extent = B.make(F.min(box["xmin"]), F.min(box["ymin"]), F.max(box["xmax"]), F.max(box["ymax"]))
    write_parquet(written.groupBy("file").agg(F.count("*").alias("n_rows"), extent.alias("extent")), f"{path}/index")
    return written


def tiles_in_area(like: DataFrame, path: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """The archive's tiles whose usable box overlaps an area, edges included.

    Opens only files whose extent overlaps it.  ``like`` is a table with the
    archive's columns, such as the one that was archived.
    """
    spark, area = like.sparkSession, B.make(*map(F.lit, (xmin, ymin, xmax, ymax)))
    files = [row.file for row in spark.read.parquet(f"{path}/index").where(B.overlaps("extent", area)).select("file").collect()]
    if not files:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*files).where(B.usable("geometry_bbox") & B.overlaps("geometry_bbox", area))
