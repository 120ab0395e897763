"""Quick decisions by raster and lists of touching tiles, on made-up shapes."""

import struct
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from test_spatial_join import FEATURES, plain_pairs, triangles
from tilewatch.functions import wkb as W
from tilewatch.operators import spatial_join as J


def polygon(*rings):
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(
        struct.pack(f"<I{2 * len(ring) + 2}d", len(ring) + 1, *np.vstack([ring, ring[:1]]).ravel()) for ring in rings)


def star(centre, radii):
    turns = np.linspace(0, 2 * np.pi, len(radii), endpoint=False)
    return np.array(centre) + np.array(radii)[:, None] * np.column_stack([np.cos(turns), np.sin(turns)])


def test_raster_decides_most_pairs_as_the_full_test_does(monkeypatch):
    r = np.random.default_rng(5)
    tiles = [polygon(star(r.uniform(-1.5, 1.5, 2), r.uniform(0.5, 1, n) * r.choice([0.02, 0.1, 0.6])))
             for n in r.choice([3, 4, 4, 4, 5, 8], 3000)]
    tiles += [struct.pack("<BI2d", 1, 1, *r.uniform(-1, 1, 2)) for _ in range(100)]
    hole = star((0, 0), [0.3] * 6)
    areas = [polygon(star((0, 0), r.uniform(0.5, 1.2, 20)), hole), polygon(star((0.2, 0), r.uniform(0.3, 1, 9))),
             struct.pack("<BII", 1, 6, 2) + polygon(star((0, 0), [1] * 5)) + polygon(star((0.5, 0), [1] * 5)),
             struct.pack("<BII4d", 1, 2, 2, -1, -1, 1, 0.5), polygon(np.array([[-1, 0], [1, 0], [0, 0]]))]
    shapes, rows, full = W.Shapes.decode(tiles), np.arange(len(tiles)), []
    tested = W._seg_hits
    monkeypatch.setattr(W, "_seg_hits", lambda a, b: full.append(len(b)) or tested(a, b))
    quick = [W.intersects_shapes(W.decode(area).prepared(), shapes, rows) for area in areas]
    n_quick = sum(full)
    monkeypatch.setattr(W, "RASTER_FROM", len(tiles) + 1)
    plain = [W.intersects_shapes(W.decode(area).prepared(), shapes, rows) for area in areas]
    assert all((a == b).all() for a, b in zip(quick, plain, strict=True))
    assert n_quick < (sum(full) - n_quick) / 2


def test_many_areas_are_tested_together(monkeypatch):
    r, calls, tested = np.random.default_rng(7), [], W.segments_meet
    tiles = [polygon(star(r.uniform(0, 4, 2), r.uniform(0.5, 1, 4) * r.choice([0.1, 0.5, 3]))) for _ in range(200)]
    areas = [W.decode(polygon(star(r.uniform(0, 4, 2), r.uniform(0.1, 0.4, 12)), star((2, 2), [0.05] * 4))).prepared() for _ in range(100)]
    areas += [None, W.decode(struct.pack("<BI2d", 1, 1, 2, 2)).prepared(), W.decode(struct.pack("<BII4d", 1, 2, 2, 0, 0, 4, 4)).prepared()]
    shapes, rows = W.Shapes.decode([*tiles, None]), [r.choice(201, 20 if k % 9 else 0, replace=False) for k in range(len(areas))]
    monkeypatch.setattr(W, "segments_meet", lambda p, q: calls.append(len(p)) or tested(p, q))
    found = W.intersects_each(areas, shapes, rows)
    assert len(calls) == 1
    monkeypatch.setattr(W, "FEW_EDGES", 0)  # each area by itself
    apart = W.intersects_each(areas, shapes, rows)
    assert all((a == b).all() for a, b in zip(found, apart, strict=True)) and 100 < sum(x.sum() for x in found) < 1500


def test_lists_hold_every_pair_in_few_rows(spark):
    aois, tiles = triangles(60, 2.0, 1, "a"), triangles(2500, 0.3, 2, "t")
    left, right = spark.createDataFrame(aois, FEATURES), spark.createDataFrame(tiles, FEATURES).withColumn("even", F.length("pk_and_model") % 2)
    lists = J.touching_lists(left, right.coalesce(1), ["pk_and_model"], ["even"]).collect()
    _, touching = plain_pairs(aois, tiles)
    assert Counter((row.aoi_pk_and_model, tile) for row in lists for tile in row.tile_pk_and_model) == touching
    assert all(row.tile_even == (None if tile is None else len(tile) % 2) for row in lists for tile in row.tile_pk_and_model)
    assert len(lists) < touching.total() / 5
