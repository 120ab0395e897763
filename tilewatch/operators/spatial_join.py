"""Distributed spatial join of subscriptions (AOIs) and tiles.

Spark plans a range (theta) join such as four box inequalities as a broadcast
nested-loop join, which compares every tile with every subscription.  This
module turns it into an equi-join on grid cells:

1. **Cover.**  Each usable box is assigned a level (0: fine grid, 1: coarse
   grid 16x wider, 2: one cell covering everything) so that no box spans more
   than ``max_span`` cells per axis at its level, and is exploded into the
   cells it covers.  A box also emits rows at the higher levels the other side
   uses, so that a small tile can meet a large subscription on the coarse grid.
2. **Equi-join** on a single packed ``long`` cell key, with the box overlap as
   a residual condition.
3. **Emit each pair once** with the reference-point rule: a pair is kept only
   in the cell (at level ``max(level_a, level_t)``) that holds the lower-left
   corner of the two boxes' intersection.  No ``distinct``: repeated rows
   must produce repeated pairs.
4. **Refine** with the exact geometry test, evaluated in Arrow batches on the
   join's survivors only.

Candidates can outnumber both tables by far.  The exact join therefore makes no
rows of them where the subscriptions can be broadcast: each Python worker holds
their boxes and polygons (:func:`send_shapes`), finds the overlapping boxes of
many tiles at once, tests them, and returns the keys of those that touch.

The subscription side is bounded (one file replaced whole, independent of how
much tile data lands), so its cell table is broadcast when its measured size
is under ``broadcast_limit``; otherwise both sides are shuffled on the cell
key and adaptive execution splits hot cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.functions import bbox as B
from tilewatch.functions.geometry import intersects, tiles_met, touched_shapes

COARSE_FACTOR = 16
MAX_SPAN = 8
MIN_CELL = 1e-3
MAX_CELL = 45.0
# Coordinates are clamped to +-LIMIT degrees before cells are computed; the
# clamp is monotone, so overlap and the reference point are preserved.
LIMIT = 1.0e5
_XBITS = 30
_OFFSET = 1 << 29
DEFAULT_BROADCAST_LIMIT = 512 << 20
_ROW_OVERHEAD = 96
#: Bytes of subscription polygons that a Python worker holds at once, about.
SHAPES_LIMIT = 64 << 20


@dataclass(frozen=True)
class GridPlan:
    """How a join is cut into cells, and whether the subscription side is broadcast."""

    cell: float
    aoi_levels: tuple = (0, 1, 2)
    broadcast: bool = True
    aoi_cell_rows: int = 0
    aoi_cell_bytes: int = 0
    max_span: int = MAX_SPAN
    shape_bytes: int = 0
    #: Tasks that test the tiles; None lets adaptive execution choose by their size.
    tasks: int | None = None

    @property
    def coarse(self) -> float:
        return self.cell * COARSE_FACTOR


def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(-LIMIT)), F.lit(LIMIT))


def _span(lo: Column, hi: Column, size: float) -> Column:
    return F.floor(_clamp(hi) / F.lit(size)) - F.floor(_clamp(lo) / F.lit(size)) + 1


def _level(box: Column, plan: GridPlan) -> Column:
    """0 when the box spans at most max_span fine cells per axis, 1 when it
    does on the coarse grid, else 2."""
    fine = F.greatest(_span(box["xmin"], box["xmax"], plan.cell),
                      _span(box["ymin"], box["ymax"], plan.cell))
    coarse = F.greatest(_span(box["xmin"], box["xmax"], plan.coarse),
                        _span(box["ymin"], box["ymax"], plan.coarse))
    return (F.when(fine <= plan.max_span, F.lit(0))
            .when(coarse <= plan.max_span, F.lit(1)).otherwise(F.lit(2)))


def _cell_size(level: Column, plan: GridPlan) -> Column:
    return F.when(level == 0, F.lit(plan.cell)).otherwise(F.lit(plan.coarse))


def _explode_cells(df: DataFrame, box: str, levels: Column, plan: GridPlan) -> DataFrame:
    """Rows per (emitted level, covered cell), with the packed key ``_key``."""
    b = F.col(box)
    df = df.withColumn("_lvl", F.explode(levels))
    size = _cell_size(F.col("_lvl"), plan)
    world = F.col("_lvl") == 2
    cx0 = F.when(world, F.lit(0)).otherwise(F.floor(_clamp(b["xmin"]) / size))
    cx1 = F.when(world, F.lit(0)).otherwise(F.floor(_clamp(b["xmax"]) / size))
    cy0 = F.when(world, F.lit(0)).otherwise(F.floor(_clamp(b["ymin"]) / size))
    cy1 = F.when(world, F.lit(0)).otherwise(F.floor(_clamp(b["ymax"]) / size))
    df = (df.withColumn("_cx", F.explode(F.sequence(cx0, cx1)))
            .withColumn("_cy", F.explode(F.sequence(cy0, cy1))))
    key = (F.col("_lvl").cast("long") * F.lit(1 << 61)
           + (F.col("_cx") + F.lit(_OFFSET)) * F.lit(1 << _XBITS)
           + (F.col("_cy") + F.lit(_OFFSET)))
    return df.withColumn("_key", key)


def plan_grid(aois: DataFrame, box: str = "geometry_bbox", geometry: str | None = "geometry",
              cell_size: float | None = None,
              broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> GridPlan:
    """Choose the cell size and the join strategy from the subscription table.

    Two small aggregate jobs over the (bounded) subscription table: quantiles
    of box extents pick the fine cell size (the 75th percentile of the larger
    box side, so a typical subscription covers one to four cells), then the
    exact size of the exploded cell table decides broadcast versus shuffle.
    Only one aggregate row reaches the driver each time.
    """
    b = F.col(box)
    usable = aois.where(B.usable(b))
    if cell_size is None:
        ext = F.greatest(B.width(b), B.height(b))
        row = usable.agg(F.percentile_approx(ext, F.lit(0.75), F.lit(1000)).alias("p75")).first()
        p75 = row["p75"] if row is not None else None
        cell = float(p75) if p75 is not None and p75 == p75 and p75 > 0 else 1.0
    else:
        cell = float(cell_size)
    cell = min(max(cell, MIN_CELL), MAX_CELL)
    draft = GridPlan(cell=cell)
    lvl = _level(b, draft)
    geo_bytes = F.coalesce(F.octet_length(geometry), F.lit(0)) if geometry else F.lit(0)
    fine_cells = _span(b["xmin"], b["xmax"], cell) * _span(b["ymin"], b["ymax"], cell)
    coarse_cells = (_span(b["xmin"], b["xmax"], draft.coarse)
                    * _span(b["ymin"], b["ymax"], draft.coarse))
    rows = (F.when(lvl == 0, fine_cells).otherwise(F.lit(0))
            + F.when(lvl <= 1, coarse_cells).otherwise(F.lit(0)) + F.lit(1))
    st = usable.select(lvl.alias("lvl"), rows.alias("rows"), geo_bytes.alias("bytes")).agg(
        F.collect_set("lvl").alias("levels"),
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.lit(_ROW_OVERHEAD)).alias("size"),
        F.sum(F.col("rows") * F.col("bytes")).alias("copied"),
        F.sum("bytes").alias("bytes"),
    ).first()
    levels = tuple(sorted(st["levels"] or []))
    n_rows = int(st["rows"] or 0)
    shape_bytes = int(st["bytes"] or 0)
    size = int(st["size"] or 0) + (int(st["copied"] or 0) if shape_bytes > DEFAULT_BROADCAST_LIMIT else 0)
    return GridPlan(cell=cell, aoi_levels=levels, broadcast=size <= broadcast_limit,
                    aoi_cell_rows=n_rows, aoi_cell_bytes=size, shape_bytes=shape_bytes)


def spread(scan: DataFrame) -> DataFrame:
    """Give a tile table that is read in fewer partitions than the cluster has
    cores (one large row group, a single small file) enough parallelism for the
    exact test.  Tables of many files keep their scan partitioning and are not
    shuffled.  Only for plain scans: counting the partitions of a joined or
    grouped input would run its shuffles."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def bbox_join(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None,
              cell_size: float | None = None, box: str = "geometry_bbox") -> DataFrame:
    """Candidate pairs: every (subscription row, tile row) whose usable stored
    boxes overlap, edges included.  Output columns are the inputs' columns
    prefixed ``aoi_`` and ``tile_``; repeated rows give repeated pairs."""
    if plan is None:
        plan = plan_grid(aois, box=box, cell_size=cell_size)
    a = _prefixed(aois, "aoi_").where(B.usable(F.col("aoi_" + box)))
    t = _prefixed(tiles, "tile_").where(B.usable(F.col("tile_" + box)))
    abox, tbox = F.col("aoi_" + box), F.col("tile_" + box)

    a = a.withColumn("_alvl", _level(abox, plan))
    a_levels = F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda x: x >= F.col("_alvl"))
    a_cells = _explode_cells(a, "aoi_" + box, a_levels, plan).select(
        *[c for c in a.columns], F.col("_key").alias("_akey"))

    t = t.withColumn("_tlvl", _level(tbox, plan))
    higher = [lvl for lvl in plan.aoi_levels if lvl > 0]
    t_levels = F.filter(F.array(F.lit(0), F.lit(1), F.lit(2)),
                        lambda x: (x == F.col("_tlvl"))
                        | ((x > F.col("_tlvl")) & x.isin(*higher) if higher else F.lit(False)))
    t_cells = _explode_cells(t, "tile_" + box, t_levels, plan)

    top = F.greatest(F.col("_alvl"), F.col("_tlvl"))
    size = _cell_size(F.col("_lvl"), plan)
    ref_x = F.floor(F.greatest(_clamp(abox["xmin"]), _clamp(tbox["xmin"])) / size)
    ref_y = F.floor(F.greatest(_clamp(abox["ymin"]), _clamp(tbox["ymin"])) / size)
    once = (F.col("_lvl") == 2) | ((ref_x == F.col("_cx")) & (ref_y == F.col("_cy")))
    right = F.broadcast(a_cells) if plan.broadcast else a_cells
    cond = ((F.col("_key") == F.col("_akey")) & (top == F.col("_lvl"))
            & B.overlaps(abox, tbox) & once)
    pairs = t_cells.join(right, cond, "inner")
    keep = [c for c in a.columns if not c.startswith("_")] + \
           [c for c in t.columns if not c.startswith("_")]
    return pairs.select(*keep)


def send_shapes(aois: DataFrame, box: str = "geometry_bbox", geometry: str = "geometry") -> Broadcast | None:
    """The distinct subscription areas with usable boxes, broadcast to the Python workers by ``area``.

    None in the rare case that two areas share a key.
    """
    b = F.col(box)
    rows = aois.where(B.usable(b)).groupBy("area", geometry, *(b[c].alias(c) for c in B.FIELDS)).count().collect()
    keys = np.array([row["area"] for row in rows], np.int64)
    if len(np.unique(keys)) < len(keys):
        return None
    boxes = np.array([[row[c] for c in B.FIELDS] for row in rows], float).reshape(-1, 4)
    shapes = [None if row[geometry] is None else bytes(row[geometry]) for row in rows]
    copies = np.array([row["count"] for row in rows], np.int64)
    return aois.sparkSession.sparkContext.broadcast((keys, boxes, copies, shapes, {}))


def _sent_parts(aois: DataFrame, plan: GridPlan, box: str, geometry: str) -> list | None:
    """Parts of the subscriptions, keyed by ``area``, with what :func:`send_shapes` gives for each.

    Each part holds about ``SHAPES_LIMIT`` bytes of polygons, so that a worker
    never holds more.  None if the subscriptions are too large to be broadcast.
    """
    if not plan.broadcast or plan.shape_bytes > DEFAULT_BROADCAST_LIMIT:
        return None
    aois = aois.withColumn("area", F.xxhash64(geometry, box))
    n_parts = max(1, -(-plan.shape_bytes // SHAPES_LIMIT))
    parts = [aois.where(F.pmod("area", F.lit(n_parts)) == k) if n_parts > 1 else aois for k in range(n_parts)]
    sent = [send_shapes(part, box, geometry) for part in parts]
    return None if None in sent else list(zip(parts, sent, strict=True))


def _near_together(tiles: DataFrame, plan: GridPlan, box: str, geometry: str) -> DataFrame:
    """Usable tiles with prefixed columns, those of one square degree together.

    A subscription then meets many tiles in few tasks.  Crowded squares are
    cut into several ranges.
    """
    rows = _prefixed(tiles, "tile_").where(B.usable(F.col("tile_" + box)))
    square = [F.floor(_clamp(F.col("tile_" + box)[c])) for c in ("xmin", "ymin")]
    by = [*([plan.tasks] if plan.tasks else []), *square, F.xxhash64("tile_" + geometry)]
    return rows.repartitionByRange(*by).sortWithinPartitions(*square)


def _tested_tiles(aois: DataFrame, tiles: DataFrame, plan: GridPlan, box: str, geometry: str) -> list | None:
    """Pairs of a part of the subscriptions and all tiles with what they ``met`` of it, or None as in :func:`_sent_parts`."""
    sent = _sent_parts(aois, plan, box, geometry)
    if sent is None:
        return None
    rows = _near_together(tiles, plan, box, geometry)
    return [(part, rows.withColumn("met", touched_shapes(shapes, "tile_" + geometry, F.col("tile_" + box)))) for part, shapes in sent]


def _with_ids(rows: DataFrame, part: DataFrame, box: str, columns: list) -> DataFrame:
    """``rows`` of areas for each subscription of ``part`` with that area."""
    ids = _prefixed(part.where(B.usable(F.col(box))).select("area", *columns), "aoi_")
    return rows.join(F.broadcast(ids), F.col("area") == F.col("aoi_area")).drop("area", "aoi_area")


def touching_lists(aois: DataFrame, tiles: DataFrame, values: list, keys: list = (), plan: GridPlan | None = None,
                   box: str = "geometry_bbox", geometry: str = "geometry") -> DataFrame:
    """The pairs of :func:`spatial_join`, gathered in lists where they are found.

    Rows hold ``aoi_pk_and_model``, the tile columns ``keys`` and a list of each
    of the tile columns ``values`` with one item for each pair.  A subscription
    has several such rows, but far fewer than pairs; callers put them together.
    """
    if plan is None:
        plan = plan_grid(aois, box=box, geometry=geometry)
    sent = _sent_parts(aois, plan, box, geometry)
    keys, values = (["tile_" + c for c in names] for names in (keys, values))
    if sent is None:
        return _tested_pairs(aois, tiles, plan, box, geometry).where("touches").select(
            "aoi_pk_and_model", *keys, *(F.array(c).alias(c) for c in values))
    rows = _near_together(tiles, plan, box, geometry)
    return reduce(DataFrame.unionAll, (
        _with_ids(tiles_met(shapes, rows, "tile_" + geometry, "tile_" + box, keys, values), part, box, ["pk_and_model"])
        .select("aoi_pk_and_model", *keys, *values) for part, shapes in sent))


def spatial_join(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None,
                 cell_size: float | None = None, box: str = "geometry_bbox",
                 geometry: str = "geometry") -> DataFrame:
    """Pairs whose boxes overlap and whose geometries intersect (the matcher's join).

    Tiles are tested in groups against the broadcast subscriptions, so only
    touching pairs become rows.  The output holds the columns of both sides,
    but not the subscription's polygon.
    """
    if plan is None:
        plan = plan_grid(aois, box=box, geometry=geometry, cell_size=cell_size)
    tested = _tested_tiles(aois, tiles, plan, box, geometry)
    if tested is None:
        return _tested_pairs(aois, tiles, plan, box, geometry).where("touches").drop("touches")
    return reduce(DataFrame.unionAll, (
        _with_ids(rows.select("*", F.explode("met.keys").alias("area")).drop("met"), part, box, [c for c in aois.columns if c != geometry])
        for part, rows in tested))


def touched_ids(aois: DataFrame, tiles: DataFrame, key: str, plan: GridPlan | None = None,
                box: str = "geometry_bbox", geometry: str = "geometry") -> DataFrame:
    """For each value of the tile column ``key`` the subscription ids that its tiles touch, once each.

    Rows hold ``key``, ``aoi_pk_and_model``, ``n_rows`` and ``n_pairs``.  The last
    two add up to the touching tile rows of a key and to its pairs; how
    they are shared among its ids has no meaning.  Pairs are summed up by area
    before any ids are looked up, so memory goes with keys times areas near them.
    """
    if plan is None:
        plan = plan_grid(aois, box=box, geometry=geometry)
    tiles = tiles.select(key, geometry, box, F.monotonically_increasing_id().alias("row"))
    tested = _tested_tiles(aois, tiles, plan, box, geometry)
    if tested is None:
        pairs = _tested_pairs(aois, tiles, plan, box, geometry).where("touches")
        # The first id of a row stands for the row.
        once = pairs.groupBy("tile_row", F.col("tile_" + key).alias(key)).agg(
            F.min("aoi_pk_and_model").alias("aoi_pk_and_model"), F.lit(1).alias("n_rows"), F.lit(0).alias("n_pairs")).drop("tile_row")
        found = pairs.select(F.col("tile_" + key).alias(key), "aoi_pk_and_model", F.lit(0).alias("n_rows"), F.lit(1).alias("n_pairs")).unionByName(once)
    else:
        met = reduce(DataFrame.unionAll, (rows.select(F.col("tile_" + key).alias(key), "tile_row", "met.keys", "met.n_touching") for _, rows in tested))
        if len(tested) > 1:  # a row may touch areas of several parts
            met = met.groupBy(key, "tile_row").agg(F.flatten(F.collect_list("keys")).alias("keys"), F.sum("n_touching").alias("n_touching"))
        first = F.col("at") == 0
        by_area = met.select(key, "n_touching", F.posexplode("keys").alias("at", "area")).groupBy(key, "area").agg(
            F.count_if(first).alias("n_rows"), F.sum(F.when(first, F.col("n_touching")).otherwise(0)).alias("n_pairs"))
        ids = reduce(DataFrame.unionAll, (part.where(B.usable(F.col(box))).groupBy("area").agg(F.collect_set("pk_and_model").alias("ids")) for part, _ in tested))
        first = F.coalesce("at", F.lit(0)) == 0
        found = by_area.join(F.broadcast(ids), "area").select(key, "n_rows", "n_pairs", F.posexplode_outer("ids").alias("at", "aoi_pk_and_model")).select(
            key, "aoi_pk_and_model", *(F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("n_rows", "n_pairs")))
    return found.groupBy(key, "aoi_pk_and_model").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_pairs").alias("n_pairs"))


def count_pairs(aois: DataFrame, tiles: DataFrame, plan: GridPlan | None = None,
                box: str = "geometry_bbox", geometry: str = "geometry") -> DataFrame:
    """One row: ``n_candidates``, the pairs of :func:`bbox_join`, and ``n_matches``, those of :func:`spatial_join`."""
    if plan is None:
        plan = plan_grid(aois, box=box, geometry=geometry)
    tested = _tested_tiles(aois, tiles, plan, box, geometry)
    if tested is None:
        return _tested_pairs(aois, tiles, plan, box, geometry).agg(
            F.count(F.lit(1)).alias("n_candidates"), F.count_if("touches").alias("n_matches"))
    return reduce(DataFrame.unionAll, (rows.select("met") for _, rows in tested)).agg(
        F.coalesce(F.sum("met.n_boxes"), F.lit(0)).alias("n_candidates"), F.coalesce(F.sum("met.n_touching"), F.lit(0)).alias("n_matches"))


def _tested_pairs(aois: DataFrame, tiles: DataFrame, plan: GridPlan, box: str, geometry: str) -> DataFrame:
    """The pairs of :func:`bbox_join` with ``touches``: whether their geometries intersect.

    Sorted within each partition by subscription, so that an Arrow batch holds
    few distinct polygons, each decoded once.
    """
    pairs = bbox_join(aois, tiles, plan=plan, box=box).sortWithinPartitions(F.xxhash64("aoi_" + geometry))
    return pairs.withColumn("touches", intersects("aoi_" + geometry, "tile_" + geometry)).drop("aoi_" + geometry)
