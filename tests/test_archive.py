"""Tile archives: whole, in full files, and clustered, so that a lookup opens few files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from plain import table

from tilewatch.operators.archive import tiles_in_area, write_archive
from tilewatch.sources.sinks import write_geoparquet
from tilewatch.sources.tables import read_table


def usable(row):
    b = row["geometry_bbox"]
    return b is not None and None not in b.values() and b["xmin"] <= b["xmax"] and b["ymin"] <= b["ymax"]


def extent(rows):
    boxes = [r["geometry_bbox"] for r in rows if usable(r)]
    return [f(b[k] for b in boxes) for f, k in ((min, "xmin"), (min, "ymin"), (max, "xmax"), (max, "ymax"))] if boxes else None


def area(box):
    return (box[2] - box[0]) * (box[3] - box[1]) if box else 0.0


def test_lookup_opens_only_files_of_its_area(spark, tmp_path):
    tiles = read_table(spark, data_dir("odd"), "tiles")
    write_archive(tiles, str(tmp_path / "a"), 100)
    index = spark.read.parquet(str(tmp_path / "a" / "index")).collect()
    busy = max((r for r in table("odd", "tiles") if usable(r)), key=lambda r: -area(extent([r])))["geometry_bbox"]
    box = busy["xmin"], busy["ymin"], busy["xmin"] + 0.5, busy["ymin"] + 0.5
    found = tiles_in_area(tiles, str(tmp_path / "a"), *box)
    expected = [r for r in table("odd", "tiles") if usable(r) and r["geometry_bbox"]["xmin"] <= box[2] and r["geometry_bbox"]["xmax"] >= box[0]
                and r["geometry_bbox"]["ymin"] <= box[3] and r["geometry_bbox"]["ymax"] >= box[1]]
    assert Counter(r.pk_and_model for r in found.collect()) == Counter(r["pk_and_model"] for r in expected)
    assert expected and 0 < len(found.inputFiles()) < len(index) / 4
    assert not tiles_in_area(tiles, str(tmp_path / "a"), 500.0, 500.0, 501.0, 501.0).count()


def test_geoparquet_files_state_their_extent_and_hold_their_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i % 3, f"t{i}", (float(i), 0.0, i + 1.0, 2.0)) for i in range(9)],
                                 "file long, pk_and_model string, geometry_bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>")
    assert write_geoparquet(rows.repartition(2, "file"), str(tmp_path / "f"), file_col="file") == 3
    for i in range(3):
        written = pq.ParquetFile(tmp_path / "f" / f"part-{i:07d}.parquet")
        assert sorted(written.read().column("pk_and_model").to_pylist()) == [f"t{i}", f"t{i + 3}", f"t{i + 6}"]
        assert b'"bbox": [%d.0, 0.0, %d.0, 2.0]' % (i, i + 7) in written.metadata.metadata[b"geo"]
        assert written.metadata.row_group(0).column(0).compression == "ZSTD"
