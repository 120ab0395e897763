"""Box repair and validation jobs against plain Python, on tables with nulls, repeats and broken rows."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from plain import table

from tilewatch.functions.wkb import try_decode
from tilewatch.plans import quality as PQ
from tilewatch.plans import receives as PR

FIELDS = ("xmin", "ymin", "xmax", "ymax")
ODD = "odd"


def envelope(row):
    shape = try_decode(row["geometry"]) if row["geometry"] is not None else None
    return shape and shape.envelope()


def stored(row):
    return None if row["geometry_bbox"] is None else tuple(row["geometry_bbox"][f] for f in FIELDS)


def problem(box, around):
    """What is wrong with a stored box, given its geometry's envelope."""
    if box is None or None in box:
        return "null"
    if any(v != v for v in box):
        return "nan"
    if box[0] > box[2] or box[1] > box[3]:
        return "inverted"
    return "too_small" if shortfall(box, around) > 0 else None


def shortfall(box, around):
    return max(box[0] - around[0], box[1] - around[1], around[2] - box[2], around[3] - box[3])


def multiset(rows, *more):
    """Rows by id, geometry and box; not-a-number fields equal each other."""
    return Counter((r["pk_and_model"], r["geometry"] and bytes(r["geometry"]), repr(stored(r)), *(r[c] for c in more)) for r in rows)


def collect(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_box_problems_are_counted(spark):
    expected = {}
    for name in ("aois", "tiles"):
        for row in table(ODD, name):
            around = envelope(row)
            kind = around and problem(stored(row), around)
            if kind:
                n, worst = expected.get((name, kind), (0, None))
                expected[name, kind] = n + 1, max(worst or 0, shortfall(stored(row), around)) if kind == "too_small" else None
    found = {(r.table_name, r.problem): (r.n_rows, r.max_shortfall) for r in PQ.bbox_check(spark, data_dir(ODD)).collect()}
    assert {k: n for k, (n, _) in found.items()} == {k: n for k, (n, _) in expected.items()}
    assert {k: v for k, (_, v) in found.items() if v} == pytest.approx({k: v for k, (_, v) in expected.items() if v})
    assert {kind for _, kind in found} >= {"null", "too_small"}


def test_repaired_boxes_cover_and_good_ones_stay(spark):
    expected = []
    for row in table(ODD, "tiles"):
        around = envelope(row)
        box = around and (stored(row) if problem(stored(row), around) is None else around)
        expected.append({**row, "geometry_bbox": dict(zip(FIELDS, map(float, box), strict=True)) if box else None})
    assert multiset(collect(PQ.repair_bboxes(spark, data_dir(ODD))), "source_file") == multiset(expected, "source_file")


def test_float32_boxes_are_the_closest_that_cover(spark):
    expected = []
    for row in table(ODD, "aois"):
        around = envelope(row)
        if around:
            near = [np.float32(v) for v in around]
            outwards = [np.nextafter(v, np.float32(side)) if (float(v) > exact if side < 0 else float(v) < exact) else v
                        for v, exact, side in zip(near, map(float, around), (-np.inf, -np.inf, np.inf, np.inf), strict=True)]
            around = dict(zip(FIELDS, map(float, outwards), strict=True))
        expected.append({**row, "geometry_bbox": around or None})
    assert multiset(collect(PQ.float32_bboxes(spark, data_dir(ODD)))) == multiset(expected)


def test_subscription_problems_are_counted_and_unusable_rows_set_aside(spark, tmp_path):
    given = table(ODD, "aois")
    ids, expected, aside = Counter(r["pk_and_model"] for r in given), Counter(), []
    for row in given:
        shape, box, around = row["geometry"] is not None and try_decode(row["geometry"]), stored(row), envelope(row)
        kind = "null_geometry" if shape is False else "invalid_geometry" if shape is None else "empty_geometry" if shape.empty else None
        bad_box = around and problem(box, around)
        expected.update(filter(None, (
            kind, "null_id" if row["pk_and_model"] is None else "repeated_id" if ids[row["pk_and_model"]] > 1 else None,
            "null_bbox" if box is None or None in box else "bbox_not_covering" if bad_box else None)))
        aside += [row] if kind else []
    assert {r.problem: r.n_rows for r in PQ.validate_aois(spark, data_dir(ODD), str(tmp_path / "v")).collect()} == expected
    assert multiset(collect(spark.read.parquet(str(tmp_path / "v" / "quarantine")))) == multiset(aside) != Counter()


def test_split_files_are_full_and_hold_every_row(spark, tmp_path):
    given = table(ODD, "tiles")
    found = collect(PR.split_tile_files(spark, data_dir(ODD), str(tmp_path / "s"), rows_per_file=700))
    assert multiset(found) == multiset(given)
    sizes = sorted(Counter(r["file"] for r in found).values(), reverse=True)
    assert len(sizes) == -(-len(given) // 700) and set(sizes[:-1]) == {700}
    assert all(b"4326" in pq.read_metadata(f).metadata[b"geo"] for f in (tmp_path / "s").glob("*.parquet"))
