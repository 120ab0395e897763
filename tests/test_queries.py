"""Jobs against reference SQL (DuckDB over the same tables) and brute-force checks."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tilewatch.operators.spatial_join import bbox_join, plan_grid
from tilewatch.plans import arrivals as PA
from tilewatch.plans import audit as PU
from tilewatch.plans import matching as PM
from tilewatch.plans import quality as PQ
from tilewatch.sources.tables import read_table

TABLES = ["aois", "tiles", "arrivals", "attempts", "notices", "objects", "places"]

CASES = [
    ("bbox_candidate_pairs", PM.bbox_candidate_pairs, PM.BBOX_CANDIDATE_PAIRS_SQL),
    ("duplicate_aoi_ids", PQ.duplicate_aoi_ids, PQ.DUPLICATE_AOI_IDS_SQL),
    ("duplicate_tile_rows", PQ.duplicate_tile_rows, PQ.DUPLICATE_TILE_ROWS_SQL),
    ("hot_source_files", PQ.hot_source_files, PQ.HOT_SOURCE_FILES_SQL),
    ("tile_density_grid", PQ.tile_density_grid, PQ.TILE_DENSITY_GRID_SQL),
    ("redelivered_messages", PA.redelivered_messages, PA.REDELIVERED_MESSAGES_SQL),
    ("batch_fill", PA.batch_fill, PA.BATCH_FILL_SQL),
    ("storage_by_area", PU.storage_by_area, PU.STORAGE_BY_AREA_SQL),
    ("expired_objects", PU.expired_objects, PU.EXPIRED_OBJECTS_SQL),
    ("duplicate_notices", PU.duplicate_notices, PU.DUPLICATE_NOTICES_SQL),
    ("run_metrics", PU.run_metrics, PU.RUN_METRICS_SQL),
    ("run_summary", PU.run_summary, PU.RUN_SUMMARY_SQL),
    ("retry_or_dead_letter", PU.retry_or_dead_letter, PU.RETRY_OR_DEAD_LETTER_SQL),
    ("message_outcomes", PU.message_outcomes, PU.MESSAGE_OUTCOMES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, name, job, sql, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, root).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in _duck(root, sql))
    assert got == want


def _nested_loop_pairs(aois, tiles):
    def usable(p):
        b = F.col(p)
        c = b.isNotNull()
        for f in ("xmin", "ymin", "xmax", "ymax"):
            c = c & b[f].isNotNull() & ~F.isnan(b[f])
        return c & (b["xmin"] <= b["xmax"]) & (b["ymin"] <= b["ymax"])

    a = aois.select(F.col("pk_and_model").alias("a"), F.col("geometry_bbox").alias("ab")).where(
        usable("ab"))
    t = tiles.select(F.col("pk_and_model").alias("t"), F.col("geometry_bbox").alias("tb")).where(
        usable("tb"))
    cond = ((F.col("ab.xmin") <= F.col("tb.xmax")) & (F.col("ab.xmax") >= F.col("tb.xmin"))
            & (F.col("ab.ymin") <= F.col("tb.ymax")) & (F.col("ab.ymax") >= F.col("tb.ymin")))
    return Counter((r.a, r.t) for r in a.crossJoin(t).where(cond).collect())


@pytest.mark.parametrize("cell", [None, 0.01, 0.05, 3.0])
def test_grid_join_equals_nested_loop(spark, cell):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    aois, tiles = read_table(spark, root, "aois"), read_table(spark, root, "tiles")
    plan = plan_grid(aois, cell_size=cell)
    got = Counter((r.aoi_pk_and_model, r.tile_pk_and_model) for r in
                  bbox_join(aois, tiles, plan=plan).select("aoi_pk_and_model",
                                                           "tile_pk_and_model").collect())
    assert got == _nested_loop_pairs(aois, tiles)


def test_match_tiles_equals_brute_force(spark, sf0001):
    import pyarrow.parquet as pq

    from tilewatch.functions.wkb import intersects

    aois = pq.read_table(os.path.join(sf0001, "aois.parquet")).to_pylist()
    tiles = pq.read_table(os.path.join(sf0001, "tiles.parquet")).to_pylist()

    def usable(b):
        return (b is not None and all(b[k] is not None and b[k] == b[k] for k in b)
                and b["xmin"] <= b["xmax"] and b["ymin"] <= b["ymax"])

    want = {}
    for a in aois:
        ab = a["geometry_bbox"]
        if not usable(ab):
            continue
        for t in tiles:
            tb = t["geometry_bbox"]
            if not usable(tb) or not (ab["xmin"] <= tb["xmax"] and ab["xmax"] >= tb["xmin"]
                                      and ab["ymin"] <= tb["ymax"] and ab["ymax"] >= tb["ymin"]):
                continue
            if intersects(a["geometry"], t["geometry"]):
                want.setdefault(a["pk_and_model"], []).append(t["pk_and_model"])
    want = {k: sorted(v, key=lambda s: (s is not None, s or "")) for k, v in want.items()}
    got = {r.aois: list(r.tiles) for r in PM.match_tiles(spark, sf0001).collect()}
    assert got == want
    for r in PM.match_tiles(spark, sf0001).collect():
        assert r.n_tiles == len(r.tiles)
