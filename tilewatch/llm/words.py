"""Words of whole texts as numpy arrays, and 64-bit hashes of words and word windows.

A word is a longest run of bytes other than the six ASCII white-space
characters, so every function here agrees with the pattern ``[^\\x20\\x09-\\x0D]+``.
Texts arrive as Arrow arrays; nothing loops over single words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
#: Words longer than this many bytes are hashed one by one.
_LONG = 64


class Words(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(batches, column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and each text's offsets in them; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Word spans of each text; ``lower`` folds A-Z in the returned bytes."""
    data, offsets = flat_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[1:-1][edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(_LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, order included."""
    h = (a * _A + b) ^ (a >> np.uint64(29))
    h *= _B
    h ^= h >> np.uint64(32)
    h *= _A
    return h ^ (h >> np.uint64(29))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    size = words.ends - words.starts
    out = mix(size.astype(np.uint64), eights[words.starts] & _KEEP[np.minimum(size, 8)])
    left = np.flatnonzero((size > 8) & (size <= _LONG))
    for at in range(8, _LONG, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        rest = eights[words.starts[left] + at] & _KEEP[np.minimum(size[left] - at, 8)]
        out[left] = mix(out[left], rest)
    for w in np.flatnonzero(size > _LONG):
        digest = hashlib.blake2b(words.data[words.starts[w]:words.ends[w]], digest_size=8).digest()
        out[w] = np.frombuffer(digest, "<u8")[0]
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive hashes, built by doubling; item ``i`` starts at ``i``."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    done, length, out = 0, 1, None
    part = hashes
    while True:
        if size & length:
            out = part if out is None else mix(out[:len(part) - done], part[done:])
            done += length
        length *= 2
        if length > size:
            break
        part = mix(part[:-(length // 2)], part[length // 2:])
    return out


def ragged(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``firsts[i] .. firsts[i] + counts[i] - 1`` of every ``i``, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - counts), counts)
