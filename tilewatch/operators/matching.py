"""Operators over the matcher's touching pairs: result lists and their summaries.

All take the pairs produced by :func:`tilewatch.operators.spatial_join.spatial_join`
(columns prefixed ``aoi_`` and ``tile_``) or the raw tables, and aggregate
with partial (map-side) aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.operators.spatial_join import GridPlan, bbox_join, count_pairs, spatial_join, touched_ids, touching_lists

AOI_ID = "aoi_pk_and_model"
TILE_ID = "tile_pk_and_model"


def sorted_ids(col: str) -> F.Column:
    """Ids in ascending code-point order, nulls first, repeats kept.

    ``collect_list`` drops nulls, so each id is wrapped in a struct first.
    """
    return F.transform(F.sort_array(F.collect_list(F.struct(F.col(col).alias("v")))),
                       lambda s: s["v"])


def tiles_per_aoi(pairs: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Group touching pairs by subscription id: ``aois, [keys], tiles, n_tiles``."""
    keys = [F.col(AOI_ID).alias("aois")] + [F.col(k) for k in extra_keys]
    return (pairs.groupBy(*keys)
                 .agg(sorted_ids(TILE_ID).alias("tiles"))
                 .withColumn("n_tiles", F.size("tiles").cast("long")))


def match_tiles(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None, keys: tuple = ()) -> DataFrame:
    """For each subscription id with a touching tile, the sorted list of those tiles.

    With ``keys``, columns of the tiles, one list for each of their values.
    """
    lists = touching_lists(aois, tiles, ["pk_and_model"], list(keys), plan=plan)
    return sorted_lists(lists, *(F.col("tile_" + k).alias(k) for k in keys))


def sorted_lists(lists: DataFrame, *keys: F.Column) -> DataFrame:
    """One sorted list for each subscription id and ``keys`` from rows of :func:`touching_lists`."""
    return (lists.groupBy(F.col(AOI_ID).alias("aois"), *keys)
                 .agg(F.sort_array(F.flatten(F.collect_list(TILE_ID))).alias("tiles"))
                 .withColumn("n_tiles", F.size("tiles").cast("long")))


def candidate_pairs(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    return bbox_join(aois, tiles, plan=plan).select(
        F.col(AOI_ID).alias("aois"), F.col(TILE_ID).alias("tile"),
        F.col("tile_source_file").alias("source_file"))


def exact_pairs(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    return spatial_join(aois, tiles, plan=plan).select(
        F.col(AOI_ID).alias("aois"), F.col(TILE_ID).alias("tile"),
        F.col("tile_source_file").alias("source_file"))


def distinct_of_lists(col: str) -> F.Column:
    """The distinct non-null values in a group's lists; each list is rid of repeats before it is sent on."""
    return F.array_distinct(F.flatten(F.collect_list(F.array_distinct(F.array_compact(col)))))


def match_tiles_distinct(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    """Per subscription id, each distinct non-null tile id once, sorted."""
    lists = touching_lists(aois, tiles, ["pk_and_model"], plan=plan)
    return (lists.groupBy(F.col(AOI_ID).alias("aois"))
                 .agg(F.sort_array(distinct_of_lists(TILE_ID)).alias("tiles"))
                 .withColumn("n_tiles", F.size("tiles").cast("long")))


def aoi_match_counts(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    lists = touching_lists(aois, tiles, ["pk_and_model", "source_file", "landed_at"], plan=plan)
    return (lists.groupBy(F.col(AOI_ID).alias("aois"))
                 .agg(F.sum(F.size(TILE_ID)).alias("n_pairs"),
                      F.size(distinct_of_lists(TILE_ID)).cast("long").alias("n_distinct_tiles"),
                      F.size(distinct_of_lists("tile_source_file")).cast("long").alias("n_files"),
                      F.min(F.array_min("tile_landed_at")).alias("first_landed_at"),
                      F.max(F.array_max("tile_landed_at")).alias("last_landed_at")))


def approx_distinct_tiles_per_aoi(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tiles per subscription (mergeable sketches)."""
    return (pairs.groupBy(F.col(AOI_ID).alias("aois"))
                 .agg(F.approx_count_distinct(TILE_ID, rsd).cast("long").alias("est_distinct_tiles")))


def tile_fanout(tiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per tile id (every id in the tiles table, null included): subscriptions touched."""
    per_tile = (pairs.groupBy(F.col(TILE_ID).alias("tile"))
                     .agg(F.count_distinct(AOI_ID).alias("n_aoi_ids"),
                          F.count(F.lit(1)).alias("n_pairs")))
    ids = tiles.select(F.col("pk_and_model").alias("tile")).distinct()
    return (ids.join(per_tile, ids["tile"].eqNullSafe(per_tile["tile"]), "left")
               .select(ids["tile"],
                       F.coalesce(per_tile["n_aoi_ids"], F.lit(0)).alias("n_aoi_ids"),
                       F.coalesce(per_tile["n_pairs"], F.lit(0)).alias("n_pairs")))


def matches_per_source_file(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    """Per landed file: rows, rows touching anything, pairs, distinct subscriptions."""
    rows = tiles.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    # Each id has one row for each file, so a plain count tells them.
    per_file = touched_ids(aois, tiles, "source_file", plan=plan).groupBy("source_file").agg(
        F.sum("n_rows").alias("n_matched_rows"), F.sum("n_pairs").alias("n_pairs"), F.count(AOI_ID).alias("n_aoi_ids"))
    out = rows.join(per_file, "source_file", "left")
    return out.select("source_file", "n_rows",
                      F.coalesce("n_matched_rows", F.lit(0)).alias("n_matched_rows"),
                      F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
                      F.coalesce("n_aoi_ids", F.lit(0)).alias("n_aoi_ids"))


def with_row_id(df: DataFrame, name: str = "_row") -> DataFrame:
    """Tag rows so exact repeats stay distinguishable through a join."""
    return df.withColumn(name, F.monotonically_increasing_id())


def top_aois_by_tiles(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The k subscription ids with most touching tiles (distributed top-k)."""
    counts = pairs.groupBy(F.col(AOI_ID).alias("aois")).agg(F.count(F.lit(1)).alias("n_tiles"))
    top = counts.orderBy(F.col("n_tiles").desc(), F.col("aois").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n_tiles").desc(), F.col("aois").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "aois", "n_tiles")


def candidate_precision(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    """Box candidates, exact matches and their ratio, in one pass over the candidates."""
    agg = count_pairs(aois, tiles, plan=plan)
    return agg.select("n_candidates", "n_matches",
                      F.when(F.col("n_candidates") > 0,
                             F.col("n_matches") / F.col("n_candidates")).alias("precision"))


def match_tiles_by_day(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None) -> DataFrame:
    # Whole days since 1970 in UTC, whatever the session's time zone.
    days = tiles.withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int")))
    return match_tiles(aois, days, plan=plan, keys=("day",))


def aoi_coverage(aois: DataFrame, pairs: DataFrame) -> DataFrame:
    """Subscription ids (null is one value) that no tile touches, with their row counts."""
    ids = aois.groupBy(F.col("pk_and_model").alias("aois")).agg(F.count(F.lit(1)).alias("n_rows"))
    matched = pairs.select(F.col(AOI_ID).alias("m")).distinct()
    return ids.join(matched, ids["aois"].eqNullSafe(matched["m"]), "left_anti")
