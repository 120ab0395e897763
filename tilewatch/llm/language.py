"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams.  A
document's own list is compared with each profile by the out-of-place
distance: how far each n-gram stands from its place in the profile, or the
profile's length where it is absent.  The nearest profile gives the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.words import text_blocks

UNKNOWN = "und"
#: N-grams in a profile.
LENGTH = 300
#: Bytes of text that a task counts at once; their n-grams take up to a hundred times as much memory.
COUNTED_TOGETHER = 1 << 20
_BITS = 21  # of a code point


class Profiles(NamedTuple):
    """``places[l, i]`` is the place of ``grams[i]`` in the profile of ``names[l]``."""

    names: list[str]
    grams: np.ndarray
    places: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Character n-grams of one to three letters within words, each packed into an integer.

    Letters are lower-cased; a word's edges count as one more character.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[np.concatenate([[0], codes, [0]])].astype(np.uint64)
    keep = codes > 0
    keep[0] = True
    keep[1:] |= codes[:-1] > 0  # one edge between words
    codes = codes[keep]
    two = (codes[:-1] << np.uint64(_BITS)) | codes[1:]
    three = (two[:-1] << np.uint64(_BITS)) | codes[2:]
    return np.concatenate([codes[codes > 0], two, three[codes[1:-1] > 0]])


def most_frequent(grams: np.ndarray) -> np.ndarray:
    """The profile of one document: its n-grams from the most frequent on, ties by the n-gram."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:LENGTH]]


def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n``: the n-grams of each language in each block of texts."""
    for block in text_blocks(batches, limit=COUNTED_TOGETHER):
        langs, texts = np.array(block.column("lang").to_pylist()), block.column("text").to_pylist()
        for lang in np.unique(langs):
            own = "\n".join(texts[i] for i in np.flatnonzero(langs == lang))
            grams, counts = np.unique(ngrams(own), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(lang)] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of every language in ``lang``, from the texts of all rows where it is not null.

    Only the profiles reach the driver: a fixed number of n-grams a language.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = docs.mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = counts.withColumn("place", place).where(F.col("place") < LENGTH).select("lang", "gram", "place").collect()
    names = sorted({r[0] for r in rows})
    grams = np.array(sorted({r[1] for r in rows}), np.uint64)
    places = np.full((len(names), len(grams) + 1), LENGTH, np.int32)  # the last column: absent everywhere
    at = {n: i for i, n in enumerate(names)}
    for lang, gram, rank in rows:
        places[at[lang], np.searchsorted(grams, np.uint64(gram))] = rank
    return Profiles(names, grams, places)


def nearest_profile(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """Language and score of one text: 1 less its distance as a part of the greatest possible."""
    own = most_frequent(ngrams(text)) if text else np.zeros(0, np.uint64)
    if not len(own) or not profiles.names:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    at = np.where(profiles.grams[at] == own, at, len(profiles.grams))
    place = profiles.places[:, at]
    distance = np.where(place < LENGTH, np.abs(place - np.arange(len(own))), LENGTH).sum(axis=1)
    best = int(distance.argmin())
    return profiles.names[best], 1.0 - float(distance[best]) / (LENGTH * len(own))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of these names.

    The prediction reads the whole ``text`` and nothing else.  A text that is
    null or holds no letter gets ``und`` and 0, as does every text when there
    are no profiles.  Rows are kept as they are, repeated ones too.
    """
    @F.udf("struct<lang_pred: string, score: double>", useArrow=True)
    def predict(text: str):
        return nearest_profile(text, profiles)

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", predict(F.col("text").cast("string"))).select(*docs.columns, "_found.*")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents, by the crc32 of the id written as text, never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2
