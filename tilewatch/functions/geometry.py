"""Column functions over WKB geometry, evaluated in Arrow-batched pandas UDFs.

Each function returns a ``Column`` so it composes with the DataFrame API:
``df.withColumn("env", envelope("geometry"))`` or
``pairs.where(intersects("aoi_geometry", "tile_geometry"))``.  The numpy
kernels live in :mod:`tilewatch.functions.wkb` and are pickled by value, so
executors need no copy of this package on their Python path.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tilewatch.functions.wkb import KIND_NAMES, Shapes, decodable_many, intersects_each, intersects_shapes, plain_wkb, try_decode


BBOX_TYPE = StructType([
    StructField("xmin", DoubleType()),
    StructField("ymin", DoubleType()),
    StructField("xmax", DoubleType()),
    StructField("ymax", DoubleType()),
])

INFO_TYPE = StructType([
    StructField("kind", StringType()),
    StructField("byte_order", StringType()),
    StructField("has_z", BooleanType()),
    StructField("has_srid", BooleanType()),
    StructField("empty", BooleanType()),
    StructField("n_vertices", LongType()),
    StructField("n_parts", LongType()),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(BBOX_TYPE)
def _envelope_udf(geom: pd.Series) -> pd.DataFrame:
    n = len(geom)
    out = np.full((n, 4), np.nan)
    valid = np.zeros(n, dtype=bool)
    for i, buf in enumerate(geom.values):
        if buf is None:
            continue
        g = try_decode(buf)
        if g is None:
            continue
        env = g.envelope()
        if env is not None:
            out[i] = env
            valid[i] = True
    df = pd.DataFrame(out, columns=["xmin", "ymin", "xmax", "ymax"])
    return df.astype(object).where(pd.DataFrame(np.repeat(valid[:, None], 4, axis=1),
                                                columns=df.columns), None)


def envelope(geom) -> Column:
    """Struct (xmin, ymin, xmax, ymax) of all coordinates; null when null, empty or undecodable."""
    env = _envelope_udf(_col(geom))
    return F.when(env["xmin"].isNotNull(), env)


@pandas_udf(INFO_TYPE)
def _info_udf(geom: pd.Series) -> pd.DataFrame:
    rows = []
    for buf in geom.values:
        if buf is None:
            rows.append(("null", None, None, None, None, None, None))
            continue
        g = try_decode(buf)
        if g is None:
            rows.append(("invalid", None, None, None, None, None, None))
            continue
        h = g.header
        rows.append((KIND_NAMES[h.kind], "big" if h.big_endian else "little", h.has_z,
                     h.has_srid, g.empty, g.n_vertices, g.n_parts))
    return pd.DataFrame(rows, columns=[f.name for f in INFO_TYPE.fields])


def wkb_info(geom) -> Column:
    """Struct describing a WKB value: kind ('null', 'invalid' or an OGC kind), byte order,
    Z and SRID flags, emptiness, vertex and part counts."""
    return _info_udf(_col(geom))


@pandas_udf(StringType())
def _digest_udf(geom: pd.Series) -> pd.Series:
    return pd.Series([None if buf is None else sha256(plain_wkb(buf)).hexdigest() for buf in geom.values], dtype=object)


def shape_digest(geom) -> Column:
    """Equal for geometries with the same kind, parts and x and y values in written
    order, whatever their byte order, Z or SRID; null for null."""
    return _digest_udf(_col(geom))


@pandas_udf(BooleanType())
def _decodable_udf(geom: pd.Series) -> pd.Series:
    return pd.Series(decodable_many([None if buf is None else bytes(buf) for buf in geom.values]))


def is_decodable(geom) -> Column:
    """True when the value is exactly one complete WKB geometry."""
    return _decodable_udf(_col(geom))


# Decoded geometries are cached per Python worker so a large subscription
# polygon repeated over many candidate pairs is parsed once.
_CACHE: "OrderedDict[bytes, object]" = OrderedDict()
_CACHE_BYTES = [0]
_CACHE_LIMIT = 256 << 20


def _prepared(buf):
    if buf is None:
        return None
    key = bytes(buf)
    hit = _CACHE.get(key)
    if hit is not None:
        _CACHE.move_to_end(key)
        return hit
    g = try_decode(key)
    p = g.prepared() if g is not None else False
    if len(key) >= 512:
        _CACHE[key] = p
        _CACHE_BYTES[0] += len(key)
        while _CACHE_BYTES[0] > _CACHE_LIMIT and _CACHE:
            k, _ = _CACHE.popitem(last=False)
            _CACHE_BYTES[0] -= len(k)
    return p


def _meeting(keys, shape_of, geoms) -> pd.Series:
    """Row-wise: does the prepared shape ``shape_of(key)`` meet the WKB value in ``geoms``?

    Rows with the same key are tested together.
    """
    out = np.zeros(len(geoms), dtype=bool)
    groups: dict = {}
    for i, key in enumerate(keys):
        if key is not None:
            groups.setdefault(key, []).append(i)
    shapes = Shapes.decode([None if value is None else bytes(value) for value in geoms])
    for key, rows in groups.items():
        shape = shape_of(key)
        if shape:
            out[rows] = intersects_shapes(shape, shapes, np.array(rows))
    return pd.Series(out)


@pandas_udf(BooleanType())
def _intersects_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return _meeting([None if key is None else bytes(key) for key in a.values], _prepared, b.values)


#: Tile rows that are tested together, whatever the size of Arrow batches.
TESTED_TOGETHER = 32_768
#: Pairs of areas and tiles with overlapping boxes that are tested together, about.
NEAR_TOGETHER = 1 << 17


def _meetings(sent: tuple, values: list, boxes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each area near any of the tiles with these WKB values and stored boxes: its position,
    the tiles whose boxes overlap its own, and which of these intersect it."""
    _, areas, _, wkb, decoded = sent
    shapes = Shapes.decode(values)
    # Nearly all tiles are narrow: sorted by xmin, those near an area are neighbours.
    width = boxes[:, 2] - boxes[:, 0]
    most = float(np.quantile(width, 0.98)) if len(width) and np.isfinite(width).all() else 1.0
    narrow = width <= most
    order = np.lexsort((boxes[:, 0], ~narrow))
    n_narrow, box = int(narrow.sum()), boxes[order]
    reach = areas[:, 0] - most - 1e-12 * (np.abs(areas[:, 0]) + most)
    first = np.searchsorted(box[:n_narrow, 0], reach, "left")
    last = np.searchsorted(box[:n_narrow, 0], areas[:, 2], "right")
    low_x, low_y, high_x, high_y = (np.ascontiguousarray(c) for c in box.T)

    def overlapping(area: np.ndarray, start: int, end: int) -> np.ndarray:
        at = slice(start, end)
        return start + np.flatnonzero((high_x[at] >= area[0]) & (low_x[at] <= area[2]) & (high_y[at] >= area[1]) & (low_y[at] <= area[3]))

    # Areas beyond the tiles' common box meet none.
    near_all = ((areas[:, 1] <= high_y.max(initial=-np.inf)) & (areas[:, 3] >= low_y.min(initial=np.inf))
                & (areas[:, 0] <= high_x.max(initial=-np.inf)) & (areas[:, 2] >= low_x.min(initial=np.inf)))
    held, n = {}, 0
    for k in np.flatnonzero(near_all & ((last > first) | (n_narrow < len(values)))):
        near = np.concatenate([overlapping(areas[k], first[k], last[k]), overlapping(areas[k], n_narrow, len(values))])
        if not len(near):
            continue
        if k not in decoded:
            shape = try_decode(wkb[k]) if wkb[k] is not None else None
            decoded[k] = shape.prepared() if shape is not None else None
        held[k] = order[near]
        n += len(near)
        if n >= NEAR_TOGETHER:
            yield from zip(held, held.values(), intersects_each([decoded[k] for k in held], shapes, list(held.values())), strict=True)
            held, n = {}, 0
    if held:
        yield from zip(held, held.values(), intersects_each([decoded[k] for k in held], shapes, list(held.values())), strict=True)


def _touching(sent: tuple, values: list, boxes: np.ndarray) -> pa.StructArray:
    """What :func:`touched_shapes` returns for tiles with these WKB values and stored boxes."""
    keys, _, copies, *_ = sent
    n_boxes = np.zeros(len(values), np.int64)
    n_touching, tiles, met = n_boxes.copy(), [], []
    for k, near, touches in _meetings(sent, values, boxes):
        n_boxes[near] += copies[k]
        hit = near[touches]
        n_touching[hit] += copies[k]
        tiles.append(hit.astype(np.int32))
        met.append(np.full(len(hit), k, np.int32))
    tiles, met = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (tiles, met))
    ends = np.concatenate([[0], np.cumsum(np.bincount(tiles, minlength=len(values)))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[met[np.argsort(tiles, kind="stable")]]))
    return pa.StructArray.from_arrays([lists, pa.array(n_boxes), pa.array(n_touching)], ["keys", "n_boxes", "n_touching"])


def _gathered(batches: Iterator) -> Iterator[list]:
    """The batches in lists of at least ``TESTED_TOGETHER`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch[0])
        if n >= TESTED_TOGETHER:
            yield held
            held, n = [], 0
    if held:
        yield held


def _shapes_and_boxes(held: list) -> tuple[list, np.ndarray]:
    """WKB values and boxes of batches whose first five columns are a geometry and the sides of its box."""
    return ([value for geometries, *_ in held for value in geometries.to_pylist()],
            np.column_stack([np.concatenate([batch[c].to_numpy(zero_copy_only=False) for batch in held]) for c in range(1, 5)]))


def touched_shapes(sent: Broadcast, geometry, box) -> Column:
    """The broadcast areas that a tile meets: ``keys`` of those whose stored box overlaps
    the tile's and whose geometry intersects it, and how many rows of areas pass
    the first test (``n_boxes``) and both (``n_touching``).

    ``sent`` holds keys, boxes, numbers of equal rows and WKB values of the areas,
    and an empty dictionary, in which each Python worker keeps the areas it has
    decoded.  ``box`` must be usable.  Rules as in :func:`intersects`.
    """

    def find(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for held in _gathered(batches):
            result, start = _touching(sent.value, *_shapes_and_boxes(held)), 0
            for size in [len(batch[0]) for batch in held]:
                yield result.slice(start, size)
                start += size

    test = arrow_udf(find, "keys array<long>, n_boxes long, n_touching long").asNondeterministic()
    return test(_col(geometry), *(_col(box)[c] for c in ("xmin", "ymin", "xmax", "ymax")))


#: Pairs of areas and tiles that a Python worker holds before it returns their lists, about.
PAIRS_TOGETHER = 1 << 20


def tiles_met(sent: Broadcast, tiles: DataFrame, geometry: str, box: str, keys: list, values: list) -> DataFrame:
    """For each broadcast area the tiles it meets, by the tests of :func:`touched_shapes`.

    Rows hold ``area``, the columns ``keys`` and a list of each of the columns
    ``values``, with one item for each tile.  Tiles with equal keys that are
    tested together share a row, so there are far fewer rows than pairs.
    """
    fields = {f.name: f for f in tiles.schema}
    schema = StructType([StructField("area", LongType()), *(fields[c] for c in keys),
                         *(StructField(c, ArrayType(fields[c].dataType)) for c in values)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batch.columns for batch in batches):
            columns = [pa.concat_arrays(parts) for parts in list(zip(*held, strict=True))[5:]]
            by, listed = columns[:len(keys)], columns[len(keys):]
            code = np.zeros(sum(len(batch[0]) for batch in held), np.int64)
            for column in by:
                coded = column.dictionary_encode(null_encoding="encode")
                code = np.unique(code * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]

            def lists(found: list) -> pa.RecordBatch:
                area, met = np.repeat([k for k, _ in found], [len(hit) for _, hit in found]), np.concatenate([hit for _, hit in found])
                if by:
                    order = np.lexsort((code[met], area))
                    area, met = area[order], met[order]
                new = np.flatnonzero((np.diff(area, prepend=-1) != 0) | (np.diff(code[met], prepend=-1) != 0))
                ends = pa.array(np.append(new, len(met)).astype(np.int32))
                return pa.RecordBatch.from_arrays(
                    [pa.array(sent.value[0][area[new]]), *(column.take(pa.array(met[new])) for column in by),
                     *(pa.ListArray.from_arrays(ends, column.take(pa.array(met))) for column in listed)], names=schema.names)

            found, n = [], 0
            for k, near, touches in _meetings(sent.value, *_shapes_and_boxes(held)):
                if touches.any():
                    found.append((k, near[touches]))
                    n += len(found[-1][1])
                if n >= PAIRS_TOGETHER:
                    yield lists(found)
                    found, n = [], 0
            if found:
                yield lists(found)

    sides = [F.col(box)[c].alias(f"_{c}") for c in ("xmin", "ymin", "xmax", "ymax")]
    return tiles.select(F.col(geometry).alias("_geometry"), *sides, *(F.col(c).alias(f"_{i}") for i, c in enumerate([*keys, *values]))).mapInArrow(find, schema)


# Marked non-deterministic so the optimizer keeps the test where it is written
# (after the join and after any sort that groups pairs by subscription)
# instead of moving it below them.
_intersects_nd = _intersects_udf.asNondeterministic()


def intersects(a, b) -> Column:
    """True when two WKB geometries share at least one point in the plane.

    Touching and containment count; lying strictly inside a hole does not;
    any part of a multi-geometry or collection counts; Z and SRID are ignored;
    null, empty or undecodable geometry never intersects.  Put the side whose
    geometries repeat most (the subscriptions) first: it is decoded once per
    batch.
    """
    return _intersects_nd(_col(a), _col(b))
