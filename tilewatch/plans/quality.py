"""Quality jobs over the subscription and tile tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators import quality as Q
from tilewatch.session import run_dir
from tilewatch.sources.sinks import write_geoparquet, write_parquet
from tilewatch.sources.tables import read_table, scan_features, table_path


def _both(spark: SparkSession, root: str) -> dict:
    return {"aois": read_table(spark, root, "aois"), "tiles": read_table(spark, root, "tiles")}


def geometry_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.geometry_profile(_both(spark, root))


def bbox_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.bbox_check(_both(spark, root))


def repair_bboxes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tiles with boxes that cover their geometry, written as zstd Parquet and read back."""
    fixed = Q.repair_bboxes(read_table(spark, root, "tiles"))
    path = write_parquet(fixed, out or run_dir(spark, "repair_bboxes"))
    return spark.read.schema(fixed.schema).parquet(path)


def float32_bboxes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Subscriptions with float32 boxes rounded outwards, written as GeoParquet
    (float32 box fields) and read back as doubles."""
    narrowed = Q.float32_bboxes(read_table(spark, root, "aois"))
    path = out or run_dir(spark, "float32_bboxes")
    write_geoparquet(narrowed, path, float32_bbox=True)
    back = spark.read.parquet(path)
    return back.select("pk_and_model", "geometry",
                       F.col("geometry_bbox").cast(narrowed.schema["geometry_bbox"].dataType)
                        .alias("geometry_bbox"))


def validate_aois(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Problem counts; rows that can never match are written to a quarantine table.

    Fails when the id or geometry column is missing from the file.
    """
    aois = scan_features(spark, table_path(root, "aois"))
    flagged = Q.validate_aois(aois)
    base = out or run_dir(spark, "validate_aois")
    write_parquet(flagged.where("quarantine").select(*aois.columns, "problems"),
                  f"{base}/quarantine")
    return Q.problem_counts(flagged)


def validate_tiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per file and problem counts; unmatchable rows are quarantined and files holding
    undecodable geometry are listed as failing."""
    tiles = read_table(spark, root, "tiles")
    flagged = Q.validate_tiles(tiles).persist()
    base = out or run_dir(spark, "validate_tiles")
    write_parquet(flagged.where("quarantine").select(*tiles.columns, "problems"),
                  f"{base}/quarantine")
    write_parquet(flagged.where(F.col("_info.kind") == "invalid")
                         .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_invalid")),
                  f"{base}/failing_files")
    counts = Q.problem_counts(flagged, keys=("source_file",))
    result = write_parquet(counts, f"{base}/problems")
    flagged.unpersist()
    return spark.read.parquet(result)


def duplicate_aoi_ids(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_aoi_ids(read_table(spark, root, "aois"))


def near_duplicate_aoi_ids(spark: SparkSession, root: str) -> DataFrame:
    return Q.near_duplicate_aoi_ids(read_table(spark, root, "aois"))


def duplicate_tile_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_tile_rows(read_table(spark, root, "tiles"))


def approx_bbox_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.bbox_size_quantiles(_both(spark, root))


def tile_density_grid(spark: SparkSession, root: str) -> DataFrame:
    return Q.tile_density_grid(read_table(spark, root, "tiles"))


def hot_source_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.hot_source_files(read_table(spark, root, "tiles"))


def heavy_aois(spark: SparkSession, root: str) -> DataFrame:
    return Q.heavy_aois(read_table(spark, root, "aois"))


# Reference SQL (DuckDB dialect) for jobs that need no geometry decoding.

DUPLICATE_AOI_IDS_SQL = """
SELECT pk_and_model AS aois, count(*) AS n_rows,
       count(DISTINCT geometry) + max(CASE WHEN geometry IS NULL THEN 1 ELSE 0 END) AS n_geometries
FROM aois GROUP BY pk_and_model HAVING count(*) > 1
"""

DUPLICATE_TILE_ROWS_SQL = """
WITH g AS (
  SELECT source_file, count(*) AS n FROM tiles
  GROUP BY pk_and_model, geometry, geometry_bbox, source_file, landed_at HAVING count(*) > 1)
SELECT source_file, count(*) AS n_groups, sum(n - 1) AS n_extra_rows FROM g GROUP BY source_file
"""

HOT_SOURCE_FILES_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS n_rows, count(DISTINCT landed_at) AS n_landings
  FROM tiles GROUP BY source_file)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, source_file) AS INTEGER) AS rank,
       source_file, n_rows, n_rows / (SELECT count(*) FROM tiles)::DOUBLE AS share, n_landings
FROM f ORDER BY n_rows DESC, source_file LIMIT 10
"""

TILE_DENSITY_GRID_SQL = """
WITH u AS (
  SELECT geometry_bbox AS b FROM tiles
  WHERE geometry_bbox IS NOT NULL
    AND geometry_bbox.xmin IS NOT NULL AND NOT isnan(geometry_bbox.xmin)
    AND geometry_bbox.ymin IS NOT NULL AND NOT isnan(geometry_bbox.ymin)
    AND geometry_bbox.xmax IS NOT NULL AND NOT isnan(geometry_bbox.xmax)
    AND geometry_bbox.ymax IS NOT NULL AND NOT isnan(geometry_bbox.ymax)
    AND geometry_bbox.xmin <= geometry_bbox.xmax AND geometry_bbox.ymin <= geometry_bbox.ymax),
x AS (
  SELECT unnest(range(CAST(floor(b.xmin) AS BIGINT), CAST(floor(b.xmax) AS BIGINT) + 1)) AS cell_x,
         CAST(floor(b.ymin) AS BIGINT) AS y0, CAST(floor(b.ymax) AS BIGINT) AS y1 FROM u),
c AS (SELECT cell_x, unnest(range(y0, y1 + 1)) AS cell_y FROM x)
SELECT CAST(cell_x AS INTEGER) AS cell_x, CAST(cell_y AS INTEGER) AS cell_y, count(*) AS n_tiles
FROM c GROUP BY 1, 2
"""
