"""Matching jobs over a folder of tables: the flagship match and its summaries.

Each job reads ``aois`` and ``tiles`` from ``root`` with declared schemas,
plans the grid join once from the subscription table, and returns a
DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators import matching as M
from tilewatch.operators.spatial_join import plan_grid, spatial_join, spread
from tilewatch.schemas import TILE
from tilewatch.session import run_dir
from tilewatch.sources.sinks import write_parquet
from tilewatch.sources.tables import read_matches, scan_aois, scan_features, table_path


def _inputs(spark: SparkSession, root: str):
    aois = scan_aois(spark, table_path(root, "aois"))
    tiles = spread(scan_features(spark, table_path(root, "tiles"), schema=TILE))
    # Tiles at hot spots take far longer than others, so several tasks for each core share the work better.
    return aois, tiles, replace(plan_grid(aois), tasks=4 * spark.sparkContext.defaultParallelism)


def _pairs(spark: SparkSession, root: str, row_id: bool = False) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    if row_id:
        tiles = M.with_row_id(tiles)
    return spatial_join(aois, tiles, plan=plan)


def match_tiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship: every subscription id with the sorted list of tiles touching it.

    The result is written as zstd Parquet (100,000-row groups) under ``out``
    (default: a fresh folder under the session's shared folder) and returned
    as read back from there.
    """
    aois, tiles, plan = _inputs(spark, root)
    result = M.match_tiles(aois, tiles, plan=plan)
    path = write_parquet(result, out or run_dir(spark, "match_tiles"))
    return read_matches(spark, path).withColumn("n_tiles", F.size("tiles").cast("long"))


def bbox_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.candidate_pairs(aois, tiles, plan=plan)


def exact_intersection_pairs(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.exact_pairs(aois, tiles, plan=plan)


def match_tiles_distinct(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.match_tiles_distinct(aois, tiles, plan=plan)


def aoi_match_counts(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.aoi_match_counts(aois, tiles, plan=plan)


def approx_distinct_tiles_per_aoi(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_distinct_tiles_per_aoi(_pairs(spark, root))


def tile_fanout(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.tile_fanout(tiles, spatial_join(aois, tiles, plan=plan))


def matches_per_source_file(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.matches_per_source_file(aois, tiles, plan=plan)


def top_aois_by_tiles(spark: SparkSession, root: str) -> DataFrame:
    return M.top_aois_by_tiles(_pairs(spark, root))


def candidate_precision(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.candidate_precision(aois, tiles, plan=plan)


def match_tiles_by_day(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.match_tiles_by_day(aois, tiles, plan=plan)


def aoi_coverage(spark: SparkSession, root: str) -> DataFrame:
    aois, tiles, plan = _inputs(spark, root)
    return M.aoi_coverage(aois, spatial_join(aois, tiles, plan=plan))


# Reference SQL (DuckDB dialect): the candidate pairs as a plain range join,
# which the grid join must reproduce as a multiset.
BBOX_CANDIDATE_PAIRS_SQL = """
WITH a AS (SELECT pk_and_model, geometry_bbox AS b FROM aois),
     t AS (SELECT pk_and_model, source_file, geometry_bbox AS b FROM tiles)
SELECT a.pk_and_model AS aois, t.pk_and_model AS tile, t.source_file
FROM a JOIN t
  ON a.b.xmin <= t.b.xmax AND a.b.xmax >= t.b.xmin AND a.b.ymin <= t.b.ymax AND a.b.ymax >= t.b.ymin
WHERE a.b IS NOT NULL AND t.b IS NOT NULL
  AND NOT (isnan(a.b.xmin) OR isnan(a.b.ymin) OR isnan(a.b.xmax) OR isnan(a.b.ymax))
  AND NOT (isnan(t.b.xmin) OR isnan(t.b.ymin) OR isnan(t.b.xmax) OR isnan(t.b.ymax))
  AND a.b.xmin <= a.b.xmax AND a.b.ymin <= a.b.ymax
  AND t.b.xmin <= t.b.xmax AND t.b.ymin <= t.b.ymax
"""
