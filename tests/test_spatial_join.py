"""The exact join against its two tests applied to every pair of rows, on made-up shapes."""

import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilewatch.functions.wkb import intersects
from tilewatch.operators.matching import match_tiles_distinct
from tilewatch.operators import spatial_join as J

FEATURES = "pk_and_model string, geometry binary, geometry_bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>"


def triangles(n, size, seed, prefix):
    """Made-up triangles, some giant, repeated, null, cut short or with an unusable box."""
    r, rows = np.random.default_rng(seed), []
    for i in range(n):
        xy = r.uniform(0, 6, 2) + r.uniform(0, size * (20 if i % 29 == 0 else 1), (3, 2))
        shape = struct.pack("<BIII8d", 1, 3, 1, 4, *np.vstack([xy, xy[:1]]).ravel())
        box = (*xy.min(axis=0).tolist(), *xy.max(axis=0).tolist())
        shape = {3: None, 7: shape[:-5]}.get(i % 31, shape)
        box = {5: None, 11: (float("nan"), *box[1:]), 13: (box[2], box[1], box[0], box[3])}.get(i % 37, box)
        rows.append(rows[-1] if i % 17 == 16 else (None if i % 23 == 9 else f"{prefix}{i}", shape, box))
    return rows


def plain_pairs(aois, tiles):
    """Pairs with overlapping boxes, and those of them that also intersect."""
    def usable(rows):
        return [row for row in rows if row[2] and row[2][0] <= row[2][2] and row[2][1] <= row[2][3]]

    near = [(a, t) for a in usable(aois) for t in usable(tiles)
            if a[2][0] <= t[2][2] and a[2][2] >= t[2][0] and a[2][1] <= t[2][3] and a[2][3] >= t[2][1]]
    return len(near), Counter((a[0], t[0]) for a, t in near if a[1] and t[1] and intersects(a[1], t[1]))


@pytest.mark.parametrize("limit", [J.SHAPES_LIMIT, 3000])
def test_join_equals_every_pair_tested(spark, monkeypatch, limit):
    monkeypatch.setattr(J, "SHAPES_LIMIT", limit)  # a low one cuts the subscriptions into parts
    aois, tiles = triangles(80, 0.6, 1, "a"), triangles(300, 0.3, 2, "t")
    left, right = spark.createDataFrame(aois, FEATURES), spark.createDataFrame(tiles, FEATURES)
    near, touching = plain_pairs(aois, tiles)
    found = J.spatial_join(left, right).select("aoi_pk_and_model", "tile_pk_and_model").collect()
    assert Counter(map(tuple, found)) == touching and len(touching) > 50
    assert tuple(J.count_pairs(left, right).first()) == (near, touching.total())


def test_pairs_are_not_sorted(spark):
    """Pairs can outnumber both tables by far, so sorting them would fill the disk."""
    left, right = (spark.createDataFrame(triangles(40, 0.5, k, "x"), FEATURES) for k in (1, 2))
    plan = J.spatial_join(left, right).agg(F.count("*"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Sort" not in plan[:plan.index("Join")]


def test_distinct_tiles_are_sorted_without_a_comparing_function(spark):
    """``array_sort`` calls a function for each two items, which takes most of the time where lists are long."""
    aois, tiles = triangles(60, 0.9, 1, "a"), triangles(200, 0.5, 2, "t")
    found = match_tiles_distinct(*(spark.createDataFrame(rows, FEATURES) for rows in (aois, tiles)))
    _, touching = plain_pairs(aois, tiles)
    assert {row.aois: row.tiles for row in found.collect()} == {a: sorted({t for b, t in touching if b == a and t}) for a, _ in touching}
    assert "array_sort" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(("name", "limit"), [("SHAPES_LIMIT", J.SHAPES_LIMIT), ("SHAPES_LIMIT", 3000), ("DEFAULT_BROADCAST_LIMIT", 0)])
def test_touched_ids_add_up_to_rows_and_pairs(spark, monkeypatch, name, limit):
    monkeypatch.setattr(J, name, limit)  # low ones cut the subscriptions into parts, or join them on cells
    aois, tiles = triangles(80, 0.9, 1, "a"), triangles(300, 0.3, 2, "t")
    left, right = (spark.createDataFrame(rows, FEATURES).withColumn("file", F.length("pk_and_model")) for rows in (aois, tiles))
    found = J.touched_ids(left.drop("file"), right, "file").collect()
    pairs = J.spatial_join(left.drop("file"), right.withColumn("row", F.monotonically_increasing_id())).select(
        "tile_file", "tile_row", "aoi_pk_and_model").collect()
    assert len(pairs) == plain_pairs(aois, tiles)[1].total() > 50
    assert Counter((row.file, row.aoi_pk_and_model) for row in found) == Counter({(file, aoi) for file, _, aoi in pairs})
    for number, column in ((Counter(file for file, _ in {pair[:2] for pair in pairs}), "n_rows"), (Counter(pair[0] for pair in pairs), "n_pairs")):
        assert {file: sum(row[column] for row in found if row.file == file) for file in number} == number
