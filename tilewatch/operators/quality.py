"""Data-quality operators for subscription and tile tables.

Problems found here are the ones that make the matcher silently lose or
repeat matches: undecodable or empty geometry, stored boxes that are missing
or do not cover their geometry, repeated ids and repeated rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tilewatch.functions import bbox as B
from tilewatch.functions.geometry import BBOX_TYPE, envelope, wkb_info

GEOMETRY_KINDS = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString",
                  "MultiPolygon", "GeometryCollection")


def with_geometry_facts(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``_info`` (kind, byte order, flags, counts) and ``_env`` (envelope).

    Both UDFs decode the geometry; they run in the same Arrow batch pass.
    """
    return df.withColumn("_info", wkb_info(geometry)).withColumn("_env", envelope(geometry))


def geometry_profile(tables: dict) -> DataFrame:
    """Counts of geometries by kind, byte order, Z, SRID flag and emptiness per table."""
    parts = [df.select(F.lit(name).alias("table_name"), "geometry") for name, df in tables.items()]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    info = allrows.select("table_name", wkb_info("geometry").alias("i"))
    return (info.groupBy("table_name", F.col("i.kind").alias("kind"),
                         F.col("i.byte_order").alias("byte_order"),
                         F.col("i.has_z").alias("has_z"), F.col("i.has_srid").alias("has_srid"),
                         F.col("i.empty").alias("empty"))
                .agg(F.count(F.lit(1)).alias("n_rows")))


def _shortfall(stored: Column, env: Column) -> Column:
    return F.greatest(stored["xmin"] - env["xmin"], stored["ymin"] - env["ymin"],
                      env["xmax"] - stored["xmax"], env["ymax"] - stored["ymax"])


def bbox_problem(box: Column, env: Column) -> Column:
    """'null', 'nan', 'inverted', 'too_small' or null (box fine), for a decodable
    non-empty geometry whose envelope is ``env``."""
    return (F.when(B.has_null_field(box), F.lit("null"))
             .when(B.has_nan_field(box), F.lit("nan"))
             .when(B.inverted(box), F.lit("inverted"))
             .when(~B.contains(box, env), F.lit("too_small")))


def bbox_check(tables: dict, box: str = "geometry_bbox") -> DataFrame:
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(box).alias("box"),
                               envelope("geometry").alias("env")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    flagged = (allrows.where(F.col("env").isNotNull())
                      .withColumn("problem", bbox_problem(F.col("box"), F.col("env")))
                      .where(F.col("problem").isNotNull()))
    return (flagged.groupBy("table_name", "problem")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.max(F.when(F.col("problem") == "too_small",
                                     _shortfall(F.col("box"), F.col("env")))).alias("max_shortfall")))


def repair_bboxes(tiles: DataFrame, box: str = "geometry_bbox") -> DataFrame:
    """Keep a stored box that is sound and covers its geometry; else use the envelope.

    Null when the geometry is null, empty or undecodable.
    """
    env = envelope("geometry")
    with_env = tiles.withColumn("_env", env)
    b, e = F.col(box), F.col("_env")
    keep = ~B.has_null_field(b) & ~B.has_nan_field(b) & ~B.inverted(b) & B.contains(b, e)
    fixed = F.when(e.isNull(), F.lit(None).cast(BBOX_TYPE)).when(keep, b).otherwise(e)
    return with_env.withColumn(box, fixed).drop("_env").select(*tiles.columns)


@pandas_udf(BBOX_TYPE)
def _outward_f32(box: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for k, direction in (("xmin", -np.inf), ("ymin", -np.inf), ("xmax", np.inf), ("ymax", np.inf)):
        v = box[k].to_numpy(dtype=np.float64, na_value=np.nan)
        f = v.astype(np.float32)
        wide = f.astype(np.float64)
        bad = (wide > v) if direction < 0 else (wide < v)
        f = np.where(bad, np.nextafter(f, np.float32(direction)), f)
        out[k] = f.astype(np.float64)
    return pd.DataFrame(out)


def round_outward_f32(box) -> Column:
    """Narrow a double box to float32 values that still contain it: minimums
    round down, maximums round up (rounding to nearest could lose touching pairs)."""
    b = F.col(box) if isinstance(box, str) else box
    return F.when(b.isNotNull(), _outward_f32(b))


def float32_bboxes(aois: DataFrame, box: str = "geometry_bbox") -> DataFrame:
    env = envelope("geometry")
    return aois.select("pk_and_model", "geometry", round_outward_f32(env).alias(box))


def row_problems(df: DataFrame, box: str = "geometry_bbox", repeat: Column | None = None) -> DataFrame:
    """Add ``problems``: every validation problem of each row (possibly none)."""
    info, env, b = F.col("_info"), F.col("_env"), F.col(box)
    decoded = ~info["kind"].isin("null", "invalid")
    not_covering = (decoded & ~info["empty"] & ~B.has_null_field(b)
                    & (B.has_nan_field(b) | B.inverted(b) | ~B.contains(b, env)))
    checks = [
        (F.col("pk_and_model").isNull(), "null_id"),
        (info["kind"] == "null", "null_geometry"),
        (info["kind"] == "invalid", "invalid_geometry"),
        (decoded & info["empty"], "empty_geometry"),
        (B.has_null_field(b), "null_bbox"),
        (not_covering, "bbox_not_covering"),
    ]
    if repeat is not None:
        checks.append(repeat)
    arr = F.array(*[F.when(c, F.lit(name)) for c, name in checks])
    return with_geometry_facts(df).withColumn("problems", F.filter(arr, lambda x: x.isNotNull()))


def unmatchable(df: DataFrame) -> Column:
    """Rows that can never match: null, undecodable or empty geometry."""
    info = F.col("_info")
    return info["kind"].isin("null", "invalid") | info["empty"]


def validate_aois(aois: DataFrame, box: str = "geometry_bbox") -> DataFrame:
    """Rows flagged with their problems (``problems``) and whether to quarantine them."""
    counts = (aois.where(F.col("pk_and_model").isNotNull())
                  .groupBy("pk_and_model").agg(F.count(F.lit(1)).alias("_n")))
    with_n = aois.join(counts, "pk_and_model", "left")
    repeat = (F.coalesce(F.col("_n"), F.lit(0)) > 1, "repeated_id")
    flagged = row_problems(with_n, box, repeat)
    return flagged.withColumn("quarantine", unmatchable(flagged)).drop("_n")


def validate_tiles(tiles: DataFrame, box: str = "geometry_bbox") -> DataFrame:
    """Tile rows with problems; a row repeated exactly is flagged on each copy after
    the first (copies are numbered within their identical-row group)."""
    cols = [F.col(c) for c in tiles.columns]
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    numbered = tiles.withColumn("_copy", F.row_number().over(w))
    repeat = (F.col("_copy") > 1, "repeated_row")
    flagged = row_problems(numbered, box, repeat)
    return flagged.withColumn("quarantine", unmatchable(flagged)).drop("_copy")


def problem_counts(flagged: DataFrame, keys: tuple = ()) -> DataFrame:
    return (flagged.select(*keys, F.explode("problems").alias("problem"))
                   .groupBy(*keys, "problem").agg(F.count(F.lit(1)).alias("n_rows")))


def duplicate_aoi_ids(aois: DataFrame) -> DataFrame:
    return (aois.groupBy(F.col("pk_and_model").alias("aois"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     (F.count_distinct("geometry")
                      + F.max(F.col("geometry").isNull().cast("long"))).alias("n_geometries"))
                .where(F.col("n_rows") > 1))


def _simple_fold(ch: str) -> str:
    """Case folding to one character; where full folding gives several, the lower-case form if it is one."""
    for folded in (ch.casefold(), ch.lower()):
        if len(folded) == 1:
            return folded
    return ch


@pandas_udf(StringType())
def _normalize_id(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else "".join(_simple_fold(c) for c in v.strip()))


def normalized_id(c) -> Column:
    """Id with surrounding white space removed and simple case folding applied."""
    return _normalize_id(F.col(c) if isinstance(c, str) else c)


def near_duplicate_aoi_ids(aois: DataFrame) -> DataFrame:
    per_id = (aois.where(F.col("pk_and_model").isNotNull())
                  .groupBy("pk_and_model").agg(F.count(F.lit(1)).alias("n")))
    normed = per_id.withColumn("norm", normalized_id("pk_and_model"))
    return (normed.groupBy("norm")
                  .agg(F.array_sort(F.collect_list("pk_and_model")).alias("ids"),
                       F.sum("n").alias("n_rows"))
                  .where(F.size("ids") >= 2))


def duplicate_tile_rows(tiles: DataFrame) -> DataFrame:
    groups = tiles.groupBy(*tiles.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (groups.groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("n_groups"),
                       F.sum(F.col("n") - 1).alias("n_extra_rows")))


def bbox_size_quantiles(tables: dict, box: str = "geometry_bbox",
                        accuracy: int = 10000) -> DataFrame:
    parts = []
    for name, df in tables.items():
        u = df.where(B.usable(F.col(box)))
        for measure, expr in (("width", B.width(F.col(box))), ("height", B.height(F.col(box)))):
            parts.append(u.select(F.lit(name).alias("table_name"), F.lit(measure).alias("measure"),
                                  expr.alias("v")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    q = F.percentile_approx("v", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), F.lit(accuracy))
    agg = allrows.groupBy("table_name", "measure").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("v").alias("max"))
    return agg.select("table_name", "measure", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max")


def tile_density_grid(tiles: DataFrame, cell: float = 1.0, box: str = "geometry_bbox") -> DataFrame:
    """Tiles per grid cell (default one degree), counting a tile in every cell it covers."""
    b = F.col(box)

    def idx(v):
        return F.floor(v / F.lit(cell)).cast("int")

    cells = (tiles.where(B.usable(b))
                  .select(F.explode(F.sequence(idx(b["xmin"]), idx(b["xmax"]))).alias("cell_x"),
                          idx(b["ymin"]).alias("y0"), idx(b["ymax"]).alias("y1"))
                  .select("cell_x", F.explode(F.sequence("y0", "y1")).alias("cell_y")))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n_tiles"))


def hot_source_files(tiles: DataFrame, k: int = 10) -> DataFrame:
    per_file = tiles.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("landed_at").alias("n_landings"))
    total = tiles.agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("n_rows").desc(), F.col("source_file").asc()]
    top = per_file.orderBy(*order).limit(k).crossJoin(F.broadcast(total))
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "source_file", "n_rows",
                      (F.col("n_rows") / F.col("total")).alias("share"), "n_landings")


def heavy_aois(aois: DataFrame, k: int = 20) -> DataFrame:
    info = aois.withColumn("_info", wkb_info("geometry")).where(
        ~F.col("_info.kind").isin("null", "invalid"))
    order = [F.col("n_vertices").desc(), F.col("aois").asc_nulls_last(), F.col("geometry").asc()]
    rows = info.select(F.col("pk_and_model").alias("aois"), "geometry",
                       F.col("_info.n_vertices").alias("n_vertices"),
                       F.col("_info.n_parts").alias("n_parts"),
                       F.octet_length("geometry").cast("long").alias("wkb_bytes"))
    w = Window.orderBy(*order)
    return (rows.orderBy(*order).limit(k)
                .select(F.row_number().over(w).alias("rank"), "aois", "n_vertices", "n_parts",
                        "wkb_bytes"))
