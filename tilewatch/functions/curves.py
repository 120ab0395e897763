"""Places on space-filling curves: sort keys that keep near things near."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from tilewatch.functions import bbox as B


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of integer points with ``bits`` bits a dimension."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        top = 1 << level
        for i in range(n):
            turned = (x[i] & top) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (top - 1))
            x[0] ^= np.where(turned, top - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


@pandas_udf(LongType())
def _place(x: pd.Series, y: pd.Series, size: pd.Series) -> pd.Series:
    bits = 20
    shares = np.stack([x / 360 + 0.5, y / 360 + 0.5, size / 360], axis=1)
    cells = np.clip(np.nan_to_num(shares) * (1 << bits), 0, (1 << bits) - 1)
    return pd.Series(hilbert_keys(cells, bits))


def box_place(box) -> Column:
    """Place of a lon/lat box on a curve through its centre and its larger side; null for unusable boxes.

    With the size as a dimension, large boxes lie apart from the small ones
    around them, so boxes that follow each other cover little more than their
    own areas and the gaps between their centres.
    """
    b = F.col(box) if isinstance(box, str) else box
    place = _place((b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2, F.greatest(B.width(b), B.height(b)))
    return F.when(B.usable(b), place)
