"""Tiny WKB writer for tests: builds geometry bytes from coordinate lists."""

import struct


def _hdr(code, big=False, srid=None, z=False):
    fmt = ">" if big else "<"
    if srid is not None:
        code |= 0x20000000
        if z:
            code |= 0x80000000
        return bytes([0 if big else 1]) + struct.pack(fmt + "I", code) + struct.pack(fmt + "i", srid)
    if z:
        code += 1000
    return bytes([0 if big else 1]) + struct.pack(fmt + "I", code)


def _pts(pts, big=False, z=False):
    fmt = ">" if big else "<"
    out = b""
    for p in pts:
        vals = list(p) + ([7.0] if z and len(p) == 2 else [])
        out += struct.pack(fmt + "d" * len(vals), *vals)
    return out


def point(x, y, big=False, srid=None, z=False):
    return _hdr(1, big, srid, z) + _pts([(x, y)], big, z)


def line(pts, big=False, srid=None, z=False):
    fmt = ">" if big else "<"
    return _hdr(2, big, srid, z) + struct.pack(fmt + "I", len(pts)) + _pts(pts, big, z)


def polygon(rings, big=False, srid=None, z=False):
    fmt = ">" if big else "<"
    out = _hdr(3, big, srid, z) + struct.pack(fmt + "I", len(rings))
    for r in rings:
        out += struct.pack(fmt + "I", len(r)) + _pts(r, big, z)
    return out


def multi(code, parts, big=False, srid=None):
    fmt = ">" if big else "<"
    return _hdr(code, big, srid) + struct.pack(fmt + "I", len(parts)) + b"".join(parts)


def box(x0, y0, x1, y1, **kw):
    return polygon([[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]], **kw)
