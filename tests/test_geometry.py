"""The WKB kernel against known cases and against JTS (shipped with Spark)."""

import random

import pytest
from wkbgen import box, line, multi, point, polygon

from tilewatch.functions.wkb import decode, intersects, try_decode

SQ = box(0, 0, 4, 4)
RING = polygon([[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]])

CASES = [
    ("identical", SQ, SQ, True),
    ("shared edge", SQ, box(4, 0, 8, 4), True),
    ("shared corner", SQ, box(4, 4, 5, 5), True),
    ("contained", SQ, box(1, 1, 2, 2), True),
    ("crossing, no vertex inside", SQ, box(-1, 1, 5, 2), True),
    ("only the boxes overlap", SQ, polygon([[(3, 6), (6, 3), (6, 6), (3, 6)]]), False),
    ("inside a hole", RING, box(1.5, 1.5, 2.5, 2.5), False),
    ("fills a hole exactly", RING, box(1, 1, 3, 3), True),
    ("in a concave notch", polygon([[(0, 0), (4, 0), (4, 4), (2, 1), (0, 4), (0, 0)]]),
     point(2, 3), False),
    ("between two parts", multi(6, [polygon([[(-2, 0), (-1, 0), (-1, 1), (-2, 0)]]),
                                    polygon([[(5, 0), (6, 0), (6, 1), (5, 0)]])]), SQ, False),
    ("only the second part inside", multi(6, [polygon([[(8, 8), (9, 8), (9, 9), (8, 8)]]),
                                              polygon([[(1, 1), (2, 1), (2, 2), (1, 1)]])]),
     SQ, True),
    ("point on the boundary", SQ, point(4, 2), True),
    ("line passing through", SQ, line([(-1, 2), (5, 2)]), True),
    ("collinear but apart", line([(0, 0), (1, 1)]), line([(2, 2), (3, 3)]), False),
    ("collection", SQ, multi(7, [point(9, 9), point(1, 1)]), True),
    ("empty", SQ, polygon([]), False),
    ("big-endian with Z", box(0, 0, 4, 4, big=True, z=True), box(3, 3, 5, 5, srid=4326), True),
    ("EWKB with SRID and Z", box(0, 0, 4, 4, srid=4326, z=True), point(2, 2, big=True), True),
    ("negative coordinates", box(-5, -5, -1, -1), box(-1, -1, 0, 0), True),
]


@pytest.mark.parametrize("name,a,b,expected", CASES, ids=[c[0] for c in CASES])
def test_known_cases(name, a, b, expected):
    assert intersects(a, b) is expected
    assert intersects(b, a) is expected


def test_invalid_values():
    good = box(0, 0, 1, 1)
    assert try_decode(good[:-3]) is None          # truncated
    assert try_decode(good + b"\x00") is None      # bytes left over
    assert try_decode(b"\x01\x09\x00\x00\x00") is None  # unknown type code
    assert try_decode(None) is None
    assert not intersects(good[:-3], good)


def test_envelope_and_counts():
    g = decode(multi(6, [box(0, 0, 1, 1), box(5, -2, 6, 3, big=True)]))
    assert g.envelope() == (0.0, -2.0, 6.0, 3.0)
    assert g.n_vertices == 10
    assert g.n_parts == 2
    assert decode(polygon([])).empty


def _random_shape(rng):
    kind = rng.choice(["box", "tri", "line", "point", "ring"])
    x, y = rng.randint(-6, 6), rng.randint(-6, 6)
    w, h = rng.randint(1, 5), rng.randint(1, 5)
    if kind == "box":
        return box(x, y, x + w, y + h)
    if kind == "tri":
        return polygon([[(x, y), (x + w, y), (x, y + h), (x, y)]])
    if kind == "line":
        return line([(x, y), (x + w, y + h), (x + w, y)])
    if kind == "point":
        return point(x, y)
    return polygon([[(x, y), (x + 4, y), (x + 4, y + 4), (x, y + 4), (x, y)],
                    [(x + 1, y + 1), (x + 3, y + 1), (x + 3, y + 3), (x + 1, y + 3), (x + 1, y + 1)]])


def test_agrees_with_jts(spark):
    jts = spark._jvm.org.locationtech.jts
    reader = jts.io.WKBReader()
    rng = random.Random(7)
    for _ in range(400):
        a, b = _random_shape(rng), _random_shape(rng)
        expected = reader.read(bytearray(a)).intersects(reader.read(bytearray(b)))
        assert intersects(a, b) == expected, (a, b)
