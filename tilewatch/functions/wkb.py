"""Well-known-binary geometry decoding and planar predicates, in numpy.

These kernels run inside Arrow-batched UDFs on the executors (see
``tilewatch.functions.geometry``).  They accept ISO WKB (Z/M as type code
thousands) and PostGIS EWKB (Z, M and SRID flags in the high bits), either byte
order, and every OGC kind: points, lines, polygons, their multi forms and
collections.

Intersection follows the planar "not disjoint" rule: boundary contact and
containment count, lying strictly inside a hole does not.  The decision is
made from three facts that together are exact for valid geometry:

1. some segment of one side meets some segment of the other (points are
   degenerate segments), or
2. the first vertex of some component of one side lies inside an areal part
   of the other (even-odd over that part's rings, so holes are respected).

Orientation signs use a floating-point filter with an exact rational fallback
when the result is too close to zero to trust (Shewchuk's orient2d bound).
"""

from __future__ import annotations

import struct
from fractions import Fraction

import numpy as np

KIND_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}

_EWKB_Z = 0x80000000
_EWKB_M = 0x40000000
_EWKB_SRID = 0x20000000
# Shewchuk's first error bound for orient2d: (3 + 16 eps) eps with eps = 2**-53.
_ORIENT_BOUND = (3.0 + 16.0 * 2.0**-53) * 2.0**-53


class InvalidWKB(ValueError):
    """The bytes are not exactly one complete WKB value."""


class Header:
    __slots__ = ("kind", "big_endian", "has_z", "has_m", "has_srid", "srid")

    def __init__(self, kind, big_endian, has_z, has_m, has_srid, srid):
        self.kind = kind
        self.big_endian = big_endian
        self.has_z = has_z
        self.has_m = has_m
        self.has_srid = has_srid
        self.srid = srid


class Geometry:
    """A decoded geometry: its outer header and its flattened parts.

    ``points``: list of (1, 2) arrays; ``lines``: list of (n, 2) arrays;
    ``polygons``: list of lists of (n, 2) rings, the shell first.  Only x and
    y are kept.  ``n_vertices`` counts every coordinate tuple read, closing
    points included; ``n_parts`` counts points, lines and polygons.
    """

    __slots__ = ("header", "points", "lines", "polygons", "n_vertices", "n_parts", "_prep")

    def __init__(self, header):
        self.header = header
        self.points = []
        self.lines = []
        self.polygons = []
        self.n_vertices = 0
        self.n_parts = 0
        self._prep = None

    @property
    def empty(self) -> bool:
        return not (self.points or self.lines or self.polygons)

    def envelope(self):
        """(xmin, ymin, xmax, ymax) over all coordinates, or None when empty."""
        arrays = list(self.points) + list(self.lines)
        for rings in self.polygons:
            arrays.extend(rings)
        if not arrays:
            return None
        xy = np.concatenate(arrays) if len(arrays) > 1 else arrays[0]
        return (float(xy[:, 0].min()), float(xy[:, 1].min()),
                float(xy[:, 0].max()), float(xy[:, 1].max()))

    def prepared(self) -> "Prepared":
        if self._prep is None:
            self._prep = Prepared(self)
        return self._prep


def _read_header(buf: bytes, off: int, nested: bool):
    if off + 5 > len(buf):
        raise InvalidWKB("truncated header")
    order = buf[off]
    if order == 0:
        big = True
        u32 = ">I"
    elif order == 1:
        big = False
        u32 = "<I"
    else:
        raise InvalidWKB("bad byte order")
    (code,) = struct.unpack_from(u32, buf, off + 1)
    off += 5
    has_z = bool(code & _EWKB_Z)
    has_m = bool(code & _EWKB_M)
    has_srid = bool(code & _EWKB_SRID)
    code &= 0x0FFFFFFF
    base = code % 1000
    dims = code // 1000
    if dims > 3 or base not in KIND_NAMES:
        raise InvalidWKB("unknown type code")
    if dims in (1, 3):
        has_z = True
    if dims in (2, 3):
        has_m = True
    srid = None
    if has_srid:
        if off + 4 > len(buf):
            raise InvalidWKB("truncated srid")
        (srid,) = struct.unpack_from(u32[0] + "i", buf, off)
        off += 4
    return Header(base, big, has_z, has_m, has_srid, srid), off


def _read_coords(buf, off, n, ndim, big, geom):
    nbytes = n * ndim * 8
    if n < 0 or off + nbytes > len(buf):
        raise InvalidWKB("truncated coordinates")
    arr = np.frombuffer(buf, dtype=">f8" if big else "<f8", count=n * ndim, offset=off)
    geom.n_vertices += n
    return arr.reshape(n, ndim)[:, :2].astype(np.float64), off + nbytes


def _read_count(buf, off, big):
    if off + 4 > len(buf):
        raise InvalidWKB("truncated count")
    (n,) = struct.unpack_from(">I" if big else "<I", buf, off)
    return n, off + 4


def _read_value(buf, off, geom, nested):
    header, off = _read_header(buf, off, nested)
    if not nested:
        geom.header = header
    ndim = 2 + header.has_z + header.has_m
    big = header.big_endian
    kind = header.kind
    if kind == 1:
        xy, off = _read_coords(buf, off, 1, ndim, big, geom)
        geom.n_parts += 1
        if np.isnan(xy).any():
            geom.n_vertices -= 1
        else:
            geom.points.append(xy)
    elif kind == 2:
        n, off = _read_count(buf, off, big)
        xy, off = _read_coords(buf, off, n, ndim, big, geom)
        geom.n_parts += 1
        xy = xy[~np.isnan(xy).any(axis=1)]
        if len(xy) == 1:
            geom.points.append(xy)
        elif len(xy) > 1:
            geom.lines.append(xy)
    elif kind == 3:
        nrings, off = _read_count(buf, off, big)
        if nrings > (len(buf) - off) // 4:
            raise InvalidWKB("truncated rings")
        rings = []
        for _ in range(nrings):
            n, off = _read_count(buf, off, big)
            xy, off = _read_coords(buf, off, n, ndim, big, geom)
            xy = xy[~np.isnan(xy).any(axis=1)]
            if len(xy):
                rings.append(xy)
        geom.n_parts += 1
        if rings:
            geom.polygons.append(rings)
    else:
        n, off = _read_count(buf, off, big)
        if n > (len(buf) - off) // 5:
            raise InvalidWKB("truncated parts")
        for _ in range(n):
            off = _read_value(buf, off, geom, True)
    return off


def decode(buf) -> Geometry:
    """Decode one WKB/EWKB value; raise InvalidWKB unless it is exactly one value."""
    if buf is None:
        raise InvalidWKB("null")
    buf = bytes(buf)
    geom = Geometry(None)
    end = _read_value(buf, 0, geom, False)
    if end != len(buf):
        raise InvalidWKB("bytes left over")
    return geom


def _plain(buf: bytes, off: int, out: list) -> int:
    header, off = _read_header(buf, off, False)
    out.append(struct.pack("<BI", 1, header.kind))
    width = 2 + header.has_z + header.has_m

    def count() -> int:
        nonlocal off
        n, off = _read_count(buf, off, header.big_endian)
        out.append(struct.pack("<I", n))
        return n

    def points(n: int) -> None:
        nonlocal off
        if off + 8 * n * width > len(buf):
            raise InvalidWKB("truncated coordinates")
        xy = np.frombuffer(buf, ">f8" if header.big_endian else "<f8", n * width, off).reshape(n, width)[:, :2]
        out.append(xy.astype("<f8").tobytes())
        off += 8 * n * width

    if header.kind == 1:
        points(1)
    elif header.kind == 2:
        points(count())
    elif header.kind == 3:
        for _ in range(count()):
            points(count())
    else:
        for _ in range(count()):
            off = _plain(buf, off, out)
    return off


def plain_wkb(buf) -> bytes:
    """The same shape as little-endian WKB with x and y only, in written order;
    the bytes themselves when they can't be decoded."""
    buf, out = bytes(buf), []
    try:
        return b"".join(out) if _plain(buf, 0, out) == len(buf) else buf
    except (InvalidWKB, struct.error, ValueError, RecursionError):
        return buf


def try_decode(buf):
    try:
        return decode(buf)
    except (InvalidWKB, struct.error, ValueError, RecursionError):
        return None


# ----------------------------------------------------------------------------
# Robust orientation


def orient(ax, ay, bx, by, cx, cy):
    """Sign (-1, 0, 1) of the turn a -> b -> c, exact for every input."""
    detl = (ax - cx) * (by - cy)
    detr = (ay - cy) * (bx - cx)
    det = detl - detr
    sign = np.sign(det).astype(np.int8)
    unsure = (np.abs(det) <= _ORIENT_BOUND * (np.abs(detl) + np.abs(detr))) & (
        (detl != 0) | (detr != 0)
    )
    if unsure.any():
        for i in np.flatnonzero(unsure):
            fx = [Fraction(float(v[i])) for v in (ax, ay, bx, by, cx, cy)]
            d = (fx[0] - fx[4]) * (fx[3] - fx[5]) - (fx[1] - fx[5]) * (fx[2] - fx[4])
            sign[i] = (d > 0) - (d < 0)
    return sign


def segments_meet(p, q):
    """Row-wise: does segment p[i] (x1, y1, x2, y2) share a point with q[i]?"""
    p1x, p1y, p2x, p2y = p[:, 0], p[:, 1], p[:, 2], p[:, 3]
    q1x, q1y, q2x, q2y = q[:, 0], q[:, 1], q[:, 2], q[:, 3]
    d1 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    d2 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    d3 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    d4 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    hit = (d1 * d2 < 0) & (d3 * d4 < 0)

    def within(ax, ay, bx, by, cx, cy):
        return ((np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx))
                & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by)))

    hit |= (d1 == 0) & within(q1x, q1y, q2x, q2y, p1x, p1y)
    hit |= (d2 == 0) & within(q1x, q1y, q2x, q2y, p2x, p2y)
    hit |= (d3 == 0) & within(p1x, p1y, p2x, p2y, q1x, q1y)
    hit |= (d4 == 0) & within(p1x, p1y, p2x, p2y, q2x, q2y)
    return hit


# ----------------------------------------------------------------------------
# Prepared geometry: flat arrays for vectorised tests


def _ring_edges(ring):
    if len(ring) > 1 and not (ring[0] == ring[-1]).all():
        ring = np.vstack([ring, ring[:1]])
    if len(ring) < 2:
        return np.hstack([ring, ring])
    return np.hstack([ring[:-1], ring[1:]])


class Prepared:
    """Segments, areal edges and representative points of one geometry."""

    __slots__ = ("segs", "area_edges", "area_part", "n_area_parts", "reps", "bbox", "empty", "raster")

    def __init__(self, geom: Geometry):
        segs = []
        area_edges = []
        area_part = []
        reps = []
        for pt in geom.points:
            segs.append(np.hstack([pt, pt]))
            reps.append(pt)
        for line in geom.lines:
            segs.append(np.hstack([line[:-1], line[1:]]))
            reps.append(line[:1])
        for k, rings in enumerate(geom.polygons):
            for ring in rings:
                e = _ring_edges(ring)
                segs.append(e)
                area_edges.append(e)
                area_part.append(np.full(len(e), k, dtype=np.int64))
            reps.append(rings[0][:1])
        self.empty = not segs
        self.raster = None
        empty4 = np.empty((0, 4))
        self.segs = np.concatenate(segs) if segs else empty4
        self.area_edges = np.concatenate(area_edges) if area_edges else empty4
        self.area_part = np.concatenate(area_part) if area_part else np.empty(0, np.int64)
        self.n_area_parts = len(geom.polygons)
        self.reps = np.concatenate(reps) if reps else np.empty((0, 2))
        if self.empty:
            self.bbox = None
        else:
            s = self.segs
            self.bbox = (min(s[:, 0].min(), s[:, 2].min()), min(s[:, 1].min(), s[:, 3].min()),
                         max(s[:, 0].max(), s[:, 2].max()), max(s[:, 1].max(), s[:, 3].max()))


def _ranges(sorted_lo, width, qlo, qhi):
    """Index pairs (query, item) with item.lo in [qlo - width, qhi], items sorted by lo."""
    # Both roundings go outwards, so an item that just reaches the query stays in range.
    reach = np.nextafter(qlo - np.nextafter(width, np.inf), -np.inf)
    lo = np.searchsorted(sorted_lo, reach, side="left")
    hi = np.searchsorted(sorted_lo, qhi, side="right")
    counts = hi - lo
    total = int(counts.sum())
    if total == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    qidx = np.repeat(np.arange(len(qlo)), counts)
    starts = np.repeat(lo - (np.cumsum(counts) - counts), counts)
    return qidx, starts + np.arange(total)


_CHUNK = 1 << 21


def _seg_hits(a_segs, b_segs):
    """Indices of b_segs meeting any of a_segs (sweep on x, then exact test)."""
    if len(a_segs) == 0 or len(b_segs) == 0:
        return np.empty(0, np.int64)
    axlo = np.minimum(a_segs[:, 0], a_segs[:, 2])
    order = np.argsort(axlo, kind="stable")
    a = a_segs[order]
    axlo = axlo[order]
    axhi = np.maximum(a[:, 0], a[:, 2])
    aylo = np.minimum(a[:, 1], a[:, 3])
    ayhi = np.maximum(a[:, 1], a[:, 3])
    width = float((axhi - axlo).max())
    bxlo = np.minimum(b_segs[:, 0], b_segs[:, 2])
    bxhi = np.maximum(b_segs[:, 0], b_segs[:, 2])
    bylo = np.minimum(b_segs[:, 1], b_segs[:, 3])
    byhi = np.maximum(b_segs[:, 1], b_segs[:, 3])
    out = []
    step = max(1, _CHUNK // max(1, len(a)))
    for s in range(0, len(b_segs), step):
        sl = slice(s, s + step)
        qi, ai = _ranges(axlo, width, bxlo[sl], bxhi[sl])
        if len(qi) == 0:
            continue
        qi = qi + s
        keep = (axhi[ai] >= bxlo[qi]) & (aylo[ai] <= byhi[qi]) & (ayhi[ai] >= bylo[qi])
        qi, ai = qi[keep], ai[keep]
        if len(qi) == 0:
            continue
        met = segments_meet(a[ai], b_segs[qi])
        out.append(np.unique(qi[met]))
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.int64)


def _inside(points, edges, edge_group, n_groups):
    """(point, group) pairs where the point is inside the group's rings (even-odd).

    Points on an edge are not reported; callers catch boundary contact with the
    segment test.  Returns a boolean matrix-free result: arrays (pidx, group).
    """
    if len(points) == 0 or len(edges) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    eylo = np.minimum(edges[:, 1], edges[:, 3])
    order = np.argsort(eylo, kind="stable")
    e = edges[order]
    g = edge_group[order]
    eylo = eylo[order]
    eyhi = np.maximum(e[:, 1], e[:, 3])
    height = float((eyhi - eylo).max())
    out_p = []
    out_g = []
    step = max(1, _CHUNK // max(1, len(e)))
    for s in range(0, len(points), step):
        px_all = points[s:s + step, 0]
        py_all = points[s:s + step, 1]
        pi, ei = _ranges(eylo, height, py_all, py_all)
        if len(pi) == 0:
            continue
        px = px_all[pi]
        py = py_all[pi]
        x1, y1, x2, y2 = e[ei, 0], e[ei, 1], e[ei, 2], e[ei, 3]
        up = (y1 <= py) & (y2 > py)
        down = (y2 <= py) & (y1 > py)
        cand = up | down
        pi, ei, px, py = pi[cand], ei[cand], px[cand], py[cand]
        up = up[cand]
        x1, y1, x2, y2 = x1[cand], y1[cand], x2[cand], y2[cand]
        o = orient(x1, y1, x2, y2, px, py)
        crossing = (up & (o > 0)) | (~up & (o < 0))
        key = (pi[crossing] + s) * n_groups + g[ei[crossing]]
        if len(key) == 0:
            continue
        uniq, cnt = np.unique(key, return_counts=True)
        odd = uniq[cnt % 2 == 1]
        out_p.append(odd // n_groups)
        out_g.append(odd % n_groups)
    if not out_p:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(out_p), np.concatenate(out_g)


# ----------------------------------------------------------------------------
# Quick decisions: most pairs need no test of their segments


class Raster:
    """The box of a prepared geometry in cells, each inside the geometry, outside, or near its edge.

    A shape that surely covers part of an inside cell meets the geometry; one
    whose box reaches only outside cells does not.  Cells are called inside or
    outside only if no edge comes within ``MARGIN`` of a cell's width, far more
    than rounding can move a coordinate.
    """

    MARGIN = 1e-5

    def __init__(self, a: Prepared, side: int = 32):
        self.side = side
        n, (x0, y0, x1, y1) = side, a.bbox
        self.start, self.cell = np.array([x0, y0]), np.array([x1 - x0, y1 - y0]) / n
        # False where cells are so small that rounding matters.
        self.usable = bool(np.isfinite(self.cell).all() and (self.cell > 1e-8 * np.abs(a.bbox).max()).all())
        if not self.usable:
            return
        # The cells in each segment's box, and of these the ones that its line comes near.
        ends = (a.segs.reshape(-1, 2, 2) - self.start) / self.cell
        low = np.clip(np.floor(ends.min(axis=1) - self.MARGIN), 0, n - 1).astype(np.int64)
        size = np.clip(np.floor(ends.max(axis=1) + self.MARGIN), 0, n - 1).astype(np.int64) - low + 1
        counts = size.prod(axis=1)
        of = np.repeat(np.arange(len(ends)), counts)
        i, j = np.divmod(np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts), size[of, 1])
        i, j = i + low[of, 0], j + low[of, 1]
        along = ends[:, 1] - ends[:, 0]
        away = np.abs(along[of, 0] * (j + 0.5 - ends[of, 0, 1]) - along[of, 1] * (i + 0.5 - ends[of, 0, 0]))
        near = away <= np.abs(along).sum(axis=1)[of] * (0.5 + self.MARGIN) + self.MARGIN**2
        edge = np.zeros(n * n, dtype=bool)
        edge[i[near] * n + j[near]] = True
        edge, inside = edge.reshape(n, n), np.zeros((n, n), dtype=bool)
        for part in range(a.n_area_parts):
            inside |= self._covered(a.area_edges[a.area_part == part])
        self.inside = inside & ~edge
        self.n_inside, self.n_reached = self._sums(self.inside), self._sums(inside | edge)

    def _covered(self, edges: np.ndarray) -> np.ndarray:
        """Cells whose centre has an odd number of these edges to its left."""
        n = self.side
        x1, y1, x2, y2 = ((edges.reshape(-1, 2, 2) - self.start) / self.cell).reshape(-1, 4).T
        rows = np.arange(n)[:, None] + 0.5
        row, of = np.nonzero((y1 <= rows) != (y2 <= rows))
        x = x1[of] + (row + 0.5 - y1[of]) * (x2 - x1)[of] / (y2 - y1)[of]
        first = np.clip(np.ceil(x - 0.5), 0, n).astype(np.int64)
        return np.bincount(first * n + row, minlength=(n + 1) * n).reshape(n + 1, n)[:n].cumsum(axis=0) % 2 == 1

    @staticmethod
    def _sums(cells: np.ndarray) -> np.ndarray:
        return np.pad(cells.cumsum(axis=0, dtype=np.int16).cumsum(axis=1, dtype=np.int16), ((1, 0), (1, 0)))

    def _any(self, sums: np.ndarray, boxes: np.ndarray, margin: float) -> np.ndarray:
        """Which of the boxes reach one of the cells that ``sums`` counts."""
        low = np.floor((boxes[:, :2] - self.start) / self.cell - margin)
        high = np.floor((boxes[:, 2:] - self.start) / self.cell + margin) + 1
        (i, j), (k, m) = (np.clip(at, 0, self.side).astype(np.int64).T for at in (low, high))
        return sums[k, m] - sums[i, m] - sums[k, j] + sums[i, j] > 0

    def decide(self, shapes: "Shapes", place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the shapes surely meet the geometry, and which others may."""
        core = shapes.cores[place]
        sure = self._any(self.n_inside, core, 0.0)
        may = np.flatnonzero(~sure & self._any(self.n_reached, shapes.boxes[place], self.MARGIN))
        # A corner in an inside cell settles most of the others.
        at, owner = _rows_of(shapes.seg_first, place[may])
        i, j = np.floor((shapes.segs[at, :2] - self.start) / self.cell).T
        within = np.flatnonzero((i >= 0) & (i < self.side) & (j >= 0) & (j < self.side))
        sure[may[owner[within[self.inside[i[within].astype(np.int64), j[within].astype(np.int64)]]]]] = True
        return sure, may[~sure[may]]


#: Shapes that are tested against one geometry at once, from which a raster of it pays.
RASTER_FROM = 32
#: Shapes from which the cells of that raster are smaller.
FINE_FROM = 512


#: An empty box beyond all others.
NO_CORE = np.array([np.inf, np.inf, np.inf, np.inf])


def cores(xy: np.ndarray) -> np.ndarray:
    """A square inside each closed ring of shape (rings, vertices, 2), or ``NO_CORE`` where a ring is not convex."""
    centre = xy[:, :-1].mean(axis=1)
    edge = np.diff(xy, axis=1)
    turned = np.roll(edge, -1, axis=1)
    turn = edge[:, :, 0] * turned[:, :, 1] - edge[:, :, 1] * turned[:, :, 0]
    angle = np.arctan2(turn, (edge * turned).sum(axis=2)).sum(axis=1)
    # Turns to one side that add up to one round: convex and without crossings.
    convex = ((turn > 0).all(axis=1) | (turn < 0).all(axis=1)) & (np.abs(angle) < 7)
    to = centre[:, None] - xy[:, :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        room = (np.abs(edge[:, :, 0] * to[:, :, 1] - edge[:, :, 1] * to[:, :, 0]) / np.abs(edge).sum(axis=2)).min(axis=1)
    half = room * (1 - 1e-6) - 1e-12 * np.abs(xy).max(axis=(1, 2))
    return np.where((convex & (half > 0))[:, None], np.hstack([centre - half[:, None], centre + half[:, None]]), NO_CORE)


# ----------------------------------------------------------------------------
# Many geometries at once


#: Little-endian 2D polygon with one ring.
_PLAIN_POLYGON = struct.pack("<BII", 1, 3, 1)


def plain_polygons(values: list):
    """Split WKB values into polygons of one ring and others.

    Returns a list of (positions, coordinates of shape (values, vertices, 2)), one
    for each number of vertices, and the positions of all other values that are
    not None.  Most tile footprints are such polygons, and decoding them
    together takes far less time than one by one.
    """
    groups: dict = {}
    for i, value in enumerate(values):
        if value is not None:
            groups.setdefault((len(value), value[:13]), []).append(i)
    plain, rest = [], []
    for (size, head), at in groups.items():
        if head[:9] == _PLAIN_POLYGON and len(head) == 13 and size == 13 + 16 * int.from_bytes(head[9:], "little"):
            data = np.frombuffer(b"".join([values[i] for i in at]), np.uint8).reshape(len(at), size)
            plain.append((np.array(at), data[:, 13:].copy().view("<f8").reshape(len(at), -1, 2)))
        else:
            rest.extend(at)
    return plain, rest


def decodable_many(values: list) -> np.ndarray:
    """Which values are exactly one complete WKB geometry."""
    out = np.zeros(len(values), dtype=bool)
    plain, rest = plain_polygons(values)
    for at, _ in plain:
        out[at] = True
    for i in rest:
        out[i] = try_decode(values[i]) is not None
    return out


def _firsts(counts) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def _rows_of(firsts: np.ndarray, chosen: np.ndarray):
    """(item, its place in ``chosen``) of all items that the chosen shapes own."""
    counts = firsts[chosen + 1] - firsts[chosen]
    owner = np.repeat(np.arange(len(chosen)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(owner)) + (firsts[chosen] - before)[owner], owner


class Shapes:
    """Prepared geometries of many WKB values in flat arrays.

    ``place[i]`` is the position of value ``i`` in the arrays, or -1 when it is
    null, empty or undecodable.
    """

    __slots__ = ("place", "boxes", "segs", "seg_first", "edges", "edge_part", "edge_first", "parts", "reps", "rep_first", "cores")

    def __init__(self, n: int, pieces: list):
        """``pieces`` are (positions, boxes, segment counts, segments, edge counts, edges,
        parts of edges, part counts, representative counts, representatives, cores)."""
        columns = list(zip(*pieces, strict=True)) if pieces else [[np.empty(0)]] * 11
        self.place = np.full(n, -1)
        at = np.concatenate(columns[0]).astype(np.int64)
        self.place[at] = np.arange(len(at))
        self.boxes = np.concatenate(columns[1]).reshape(-1, 4)
        self.seg_first, self.segs = _firsts(columns[2]), np.concatenate(columns[3]).reshape(-1, 4)
        self.edge_first, self.edges = _firsts(columns[4]), np.concatenate(columns[5]).reshape(-1, 4)
        self.edge_part, self.parts = np.concatenate(columns[6]).astype(np.int64), np.concatenate(columns[7]).astype(np.int64)
        self.rep_first, self.reps = _firsts(columns[8]), np.concatenate(columns[9]).reshape(-1, 2)
        self.cores = np.concatenate(columns[10]).reshape(-1, 4)

    @classmethod
    def decode(cls, values: list) -> "Shapes":
        plain, rest = plain_polygons(values)
        pieces = []
        for at, xy in plain:
            usable = ~np.isnan(xy).any(axis=(1, 2))
            if xy.shape[1] > 1:
                usable &= (xy[:, 0] == xy[:, -1]).all(axis=1)
            else:
                usable[:] = False
            rest = rest + at[~usable].tolist()
            at, xy = at[usable], xy[usable]
            if len(at):
                edges = np.concatenate([xy[:, :-1], xy[:, 1:]], axis=2).reshape(-1, 4)
                boxes, one = np.hstack([xy.min(axis=1), xy.max(axis=1)]), np.ones(len(at), np.int64)
                counts = one * (xy.shape[1] - 1)
                pieces.append((at, boxes, counts, edges, counts, edges, np.zeros(len(edges)), one, one, xy[:, 0], cores(xy)))
        decoded = [(i, try_decode(values[i])) for i in rest]
        return cls(len(values), pieces + cls._single([(i, g.prepared()) for i, g in decoded if g is not None]))

    @classmethod
    def of(cls, prepared: list) -> "Shapes":
        return cls(len(prepared), cls._single([(i, p) for i, p in enumerate(prepared) if p is not None]))

    @staticmethod
    def _single(prepared: list) -> list:
        return [([i], [p.bbox], [len(p.segs)], p.segs, [len(p.area_edges)], p.area_edges, p.area_part, [p.n_area_parts], [len(p.reps)], p.reps, [NO_CORE])
                for i, p in prepared if not p.empty]


def intersects_shapes(a: Prepared, shapes: Shapes, rows: np.ndarray) -> np.ndarray:
    """Which of the values at ``rows`` of ``shapes`` the geometry ``a`` intersects."""
    return intersects_each([a], shapes, [rows])[0]


def intersects_each(areas: list, shapes: Shapes, rows: list) -> list[np.ndarray]:
    """For each of the geometries ``areas``, which of the values at its own ``rows`` of ``shapes`` it intersects.

    Most geometries have few edges and meet few shapes, so their pairs are tested together.
    """
    none = np.full(4, np.nan)
    boxes = np.array([none if a is None or a.empty else a.bbox for a in areas]).reshape(-1, 4)
    counts = np.array([len(x) for x in rows])
    owner, place = np.repeat(np.arange(len(areas)), counts), shapes.place[np.concatenate(rows)]
    hit = np.zeros(len(place), dtype=bool)
    if len(shapes.boxes):
        own, box = boxes[owner], shapes.boxes[place]
        live = np.flatnonzero((place >= 0) & (box[:, 0] <= own[:, 2]) & (box[:, 2] >= own[:, 0])
                              & (box[:, 1] <= own[:, 3]) & (box[:, 3] >= own[:, 1]))
        ends = np.searchsorted(owner[live], np.arange(len(areas) + 1))
        together, size = [], 0
        for k in np.flatnonzero(np.diff(ends)):
            a, some = areas[k], live[ends[k]:ends[k + 1]]
            if len(some) >= RASTER_FROM:
                side = 32 if len(some) < FINE_FROM else 128
                if a.raster is None or a.raster.side < side:
                    a.raster = Raster(a, side)
                if a.raster.usable:
                    hit[some], unsure = a.raster.decide(shapes, place[some])
                    some = some[unsure]
            if len(a.segs) > FEW_EDGES or len(some) > FEW_SHAPES:
                hit[some] |= _meets(a, shapes, place[some])
                continue
            together.append(some)
            size += len(some) * len(a.segs)
            if size >= _CHUNK >> 2:
                _test_pairs(areas, shapes, owner, place, np.concatenate(together), hit)
                together, size = [], 0
        if size:
            _test_pairs(areas, shapes, owner, place, np.concatenate(together), hit)
    return np.split(hit, np.cumsum(counts)[:-1])


#: A geometry with more edges, or with more shapes left to test, is tested apart from others.
FEW_EDGES, FEW_SHAPES = 256, 512


def _test_pairs(areas: list, shapes: Shapes, owner: np.ndarray, place: np.ndarray, pairs: np.ndarray, hit: np.ndarray) -> None:
    """Set ``hit`` where the geometry ``owner`` and the shape at ``place`` of one of the ``pairs`` intersect."""
    used, own = np.unique(owner[pairs], return_inverse=True)
    some, place, found = [areas[k] for k in used], place[pairs], np.zeros(len(pairs), dtype=bool)
    # 1. a component of the geometry inside an areal part of the shape, which takes least work
    at, of = _rows_of(_firsts([[len(a.reps) for a in some]]), own)
    reps = np.concatenate([a.reps for a in some])
    found[of[_inside_own(reps[at], place[of], shapes.edge_first, shapes.edges, shapes.edge_part)]] = True
    # 2. a component of the shape inside an areal part of the geometry
    rest = np.flatnonzero(~found)
    edges, part = np.concatenate([a.area_edges for a in some]), np.concatenate([a.area_part for a in some])
    at, of = _rows_of(shapes.rep_first, place[rest])
    inside = _inside_own(shapes.reps[at], own[rest[of]], _firsts([[len(a.area_edges) for a in some]]), edges, part)
    found[rest[of[inside]]] = True
    # 3. segment contact: first the segments that reach the shape's box, then these with the shape's own
    rest = np.flatnonzero(~found)
    segs, first = np.concatenate([a.segs for a in some]), _firsts([[len(a.segs) for a in some]])
    low, high = np.minimum(segs[:, :2], segs[:, 2:]), np.maximum(segs[:, :2], segs[:, 2:])
    at, pair = _rows_of(first, own[rest])
    box = shapes.boxes[place[rest]]
    for side in (0, 1):
        near = (high[:, side][at] >= box[:, side][pair]) & (low[:, side][at] <= box[:, side + 2][pair])
        at, pair = at[near], pair[near]
    other, which = _rows_of(shapes.seg_first, place[rest[pair]])
    at, pair, q = at[which], pair[which], shapes.segs[other]
    near = ((np.maximum(q[:, 0], q[:, 2]) >= low[at, 0]) & (np.minimum(q[:, 0], q[:, 2]) <= high[at, 0])
            & (np.maximum(q[:, 1], q[:, 3]) >= low[at, 1]) & (np.minimum(q[:, 1], q[:, 3]) <= high[at, 1]))
    at, pair, q = at[near], pair[near], q[near]
    found[rest[pair[segments_meet(segs[at], q)]]] = True
    hit[pairs] |= found


def _inside_own(points: np.ndarray, shape: np.ndarray, first: np.ndarray, edges: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Points inside an areal part of their own ``shape``, by the rule of :func:`_inside`."""
    at, of = _rows_of(first, shape)
    py = points[of, 1]
    up = edges[at, 1] <= py
    crossed = np.flatnonzero(up != (edges[at, 3] <= py))
    at, of, up = at[crossed], of[crossed], up[crossed]
    turn = orient(*edges[at].T, *points[of].T)
    crossing = np.where(up, turn > 0, turn < 0)
    n_parts = int(part.max(initial=0)) + 1
    key, times = np.unique(of[crossing] * n_parts + part[at[crossing]], return_counts=True)
    return key[times % 2 == 1] // n_parts


def _meets(a: Prepared, shapes: Shapes, place: np.ndarray) -> np.ndarray:
    """Which of the shapes at ``place`` the geometry ``a`` intersects."""
    found = np.zeros(len(place), dtype=bool)
    # 1. segment contact
    at, owner = _rows_of(shapes.seg_first, place)
    found[owner[_seg_hits(a.segs, shapes.segs[at])]] = True
    # 2. a component of b inside an areal part of a
    rest = np.flatnonzero(~found)
    if a.n_area_parts and len(rest):
        at, owner = _rows_of(shapes.rep_first, place[rest])
        inside, _ = _inside(shapes.reps[at], a.area_edges, a.area_part, a.n_area_parts)
        found[rest[owner[inside]]] = True
    # 3. a component of a inside an areal part of b
    rest = np.flatnonzero(~found)
    parts = shapes.parts[place[rest]]
    if parts.sum():
        at, owner = _rows_of(shapes.edge_first, place[rest])
        before = np.cumsum(parts) - parts
        _, group = _inside(a.reps, shapes.edges[at], shapes.edge_part[at] + before[owner], int(parts.sum()))
        found[rest[np.repeat(np.arange(len(rest)), parts)[group]]] = True
    return found


def intersects_many(a: Prepared, bs: list) -> np.ndarray:
    """For one geometry ``a`` and a list of prepared geometries, which intersect it."""
    return intersects_shapes(a, Shapes.of(bs), np.arange(len(bs)))


def intersects(a_wkb, b_wkb) -> bool:
    """Scalar convenience: do two WKB values share a point?"""
    a = try_decode(a_wkb)
    b = try_decode(b_wkb)
    if a is None or b is None:
        return False
    return bool(intersects_many(a.prepared(), [b.prepared()])[0])
