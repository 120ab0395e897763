"""Bounding-box column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS = ("xmin", "ymin", "xmax", "ymax")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(box) -> Column:
    """A stored box takes part in joins when it is not null, has no null or NaN
    field and is not inverted."""
    b = _col(box)
    cond = b.isNotNull()
    for f in FIELDS:
        cond = cond & b[f].isNotNull() & ~F.isnan(b[f])
    return cond & (b["xmin"] <= b["xmax"]) & (b["ymin"] <= b["ymax"])


def overlaps(a, b) -> Column:
    """Boxes overlap on both axes, shared edges and corners included."""
    a, b = _col(a), _col(b)
    return ((a["xmin"] <= b["xmax"]) & (a["xmax"] >= b["xmin"])
            & (a["ymin"] <= b["ymax"]) & (a["ymax"] >= b["ymin"]))


def contains(outer, inner) -> Column:
    """``outer`` covers ``inner`` on both axes (edges included)."""
    o, i = _col(outer), _col(inner)
    return ((o["xmin"] <= i["xmin"]) & (o["ymin"] <= i["ymin"])
            & (o["xmax"] >= i["xmax"]) & (o["ymax"] >= i["ymax"]))


def has_null_field(box) -> Column:
    b = _col(box)
    cond = b.isNull()
    for f in FIELDS:
        cond = cond | b[f].isNull()
    return cond


def has_nan_field(box) -> Column:
    b = _col(box)
    cond = F.lit(False)
    for f in FIELDS:
        cond = cond | F.isnan(b[f])
    return cond


def inverted(box) -> Column:
    b = _col(box)
    return (b["xmin"] > b["xmax"]) | (b["ymin"] > b["ymax"])


def width(box) -> Column:
    b = _col(box)
    return b["xmax"] - b["xmin"]


def height(box) -> Column:
    b = _col(box)
    return b["ymax"] - b["ymin"]


def make(xmin, ymin, xmax, ymax) -> Column:
    return F.struct(_col(xmin).alias("xmin"), _col(ymin).alias("ymin"),
                    _col(xmax).alias("xmax"), _col(ymax).alias("ymax"))
