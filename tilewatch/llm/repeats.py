"""Removal of passages that repeat across documents, found with difference-cover anchors.

A difference cover of a period holds residues such that any two positions can
be shifted by less than the period to fall on them both.  Only windows that
start at such residues of a document's word positions are hashed and compared,
a fifth of all.  Two long equal passages, wherever they stand, share such an
anchor.  Around shared anchors the full windows are then compared.

Comparisons are groupings by hash.  Rows that a task can settle by itself, such
as copies of a passage it has seen in another document, are merged into ranges
before the shuffle, so a passage in a third of all documents costs one row a
task and window.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.llm.tables import drop_saved, save
from tilewatch.llm.words import Words, find_words, hash_windows, hash_words, mix, ragged, text_blocks

#: Difference covers by period: every difference of two positions occurs among the residues.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

ROW = "route long, again long, doc_id long, start int, run int, known boolean"
_OTHER = np.uint64(0x632BE59BD9B4E019)


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of the runs of true flags that stay within one owner."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]])
    firsts = np.flatnonzero(new)
    return at[firsts], np.diff(np.append(firsts, len(at)))


def _first_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest and largest document among rows of equal key; ``docs`` is ascending."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    firsts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    lasts = np.append(firsts[1:], len(keys)) - 1
    low, high = np.empty_like(docs), np.empty_like(docs)
    low[order], high[order] = docs[order][firsts][group] if len(keys) else docs, docs[order][lasts][group] if len(keys) else docs
    return low, high


def _batch(routes, again, docs, starts, runs, known) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(routes).view(np.int64)), pa.array(np.asarray(again).view(np.int64)), pa.array(docs),
         pa.array(starts.astype(np.int32)), pa.array(runs.astype(np.int32)), pa.array(known)],
        ["route", "again", "doc_id", "start", "run", "known"])


def _settled(flags, owner, place, ids) -> pa.RecordBatch:
    """Window starts that need no comparison any more, as ranges; each has a route of its own."""
    at, runs = _runs(flags, owner)
    docs, starts = ids[owner[at]], place[at]
    return _batch(mix(docs.astype(np.uint64), starts.astype(np.uint64)), docs.astype(np.uint64), docs, starts, runs, np.ones(len(at), bool))


def _in_order(block: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]:
    """The block by ascending doc_id, its ids and words, their hashes, and each word's row and place in it."""
    block = block.take(pa.array(np.argsort(block.column("doc_id").to_numpy(), kind="stable")))
    words = find_words(block.column("text"))
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    return block, block.column("doc_id").to_numpy(), words, hash_words(words), owner, np.arange(len(owner)) - words.first[owner]


def repeated_passages(docs: DataFrame, size: int = 50) -> tuple[DataFrame, DataFrame]:
    """Windows of ``size`` words that also start in a document with a smaller ``doc_id``.

    Returns ``candidates`` (``doc_id, text`` and more: the documents that share an
    anchor) and ``spans`` (``doc_id`` and ``spans``, an array of ``start`` and
    ``run``: the windows from word ``start`` on, ``run`` of them).  Windows are
    judged on the texts as given.  Rows with equal ``doc_id`` do not repeat
    each other.  Texts that are null or shorter than ``size``, and rows without
    a ``doc_id``, have no windows.
    """
    period = max(p for p in COVERS if 2 * size >= 3 * p)
    width, cover = size - period + 1, np.isin(np.arange(period), COVERS[period])
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def anchors(batches):
        for block in text_blocks(batches):
            _, ids, words, hashes, owner, place = _in_order(block)
            last = np.diff(words.first)[owner] - size  # the last place where a full window starts
            at = np.flatnonzero(cover[place % period] & (place + width <= last + size) & (last >= 0))
            keys, own = hash_windows(hashes, width)[at], ids[owner[at]]
            low, high = _first_docs(keys, own)
            first = np.maximum(place[at] - (size - width), 0)
            count = np.minimum(place[at], last[at]) - first + 1
            rest = own != low
            marks = np.zeros(len(owner) + 1, np.int32)
            np.add.at(marks, (at - place[at] + first)[rest], 1)
            np.add.at(marks, (at - place[at] + first + count)[rest], -1)
            yield _settled(np.cumsum(marks[:-1]) > 0, owner, place, ids)
            yield _batch(keys[~rest], np.zeros((~rest).sum(), np.uint64), own[~rest], first[~rest], count[~rest], (low != high)[~rest])

    by_hash = Window.partitionBy("route", "again")
    shared = docs.where("text is not null and doc_id is not null").mapInArrow(anchors, ROW).withColumn("low", F.min("doc_id").over(by_hash)).withColumn(
        "high", F.max("doc_id").over(by_hash)).where("known or low != high")
    ranges = shared.groupBy("doc_id").agg(F.collect_set(F.struct("start", "run")).alias("ranges"))
    candidates = save(docs.join(ranges, "doc_id"), "repeat-candidates")

    def windows(batches):
        for block in text_blocks(batches):
            block, ids, words, hashes, owner, place = _in_order(block)
            marks = np.zeros(len(owner) + 1, np.int32)
            ranges = block.column("ranges")
            rows = np.repeat(np.arange(len(ids)), np.diff(np.asarray(ranges.offsets)))
            starts, runs = (ranges.flatten().field(f).to_numpy() for f in ("start", "run"))
            fits = starts + runs + size - 1 <= np.diff(words.first)[rows]
            np.add.at(marks, (words.first[rows] + starts)[fits], 1)
            np.add.at(marks, (words.first[rows] + starts + runs)[fits], -1)
            at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
            keys, again, own = hash_windows(hashes, size)[at], hash_windows(mix(hashes, _OTHER), size)[at], ids[owner[at]]
            low, _ = _first_docs(mix(keys, again), own)
            rest = own != low
            flags = np.zeros(len(owner), bool)
            flags[at[rest]] = True
            yield _settled(flags, owner, place, ids)
            yield _batch(keys[~rest], again[~rest], own[~rest], place[at[~rest]], np.ones((~rest).sum()), np.zeros((~rest).sum(), bool))

    found = candidates.mapInArrow(windows, ROW).withColumn("low", F.min("doc_id").over(by_hash)).where("known or low < doc_id")
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "run")).alias("spans"))
    return candidates, spans


def covered_words(words: Words, spans: pa.ListArray, size: int) -> np.ndarray:
    """Which words lie in one of their text's spans."""
    counts = np.diff(words.first)
    spans = spans.fill_null([]) if spans.null_count else spans
    rows = np.repeat(np.arange(len(counts)), np.diff(np.asarray(spans.offsets)))
    starts, runs = (spans.flatten().field(f).to_numpy() for f in ("start", "run"))
    marks = np.zeros(words.first[-1] + 1, np.int32)
    np.add.at(marks, words.first[rows] + starts, 1)
    np.add.at(marks, np.minimum(words.first[rows] + starts + runs + size - 1, words.first[rows + 1]), -1)
    return np.cumsum(marks[:-1]) > 0


def digest_kept(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` after removing repeated passages.

    The digest is of the kept words joined by one space, in UTF-8; without kept
    words it is that of the empty string.  Repeated rows stay, each with a result.
    """
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string"

    def digest(batches):
        for block in text_blocks(batches):
            words = find_words(block.column("text"))
            gone = np.zeros(words.first[-1], bool)
            if "spans" in block.schema.names:
                gone = covered_words(words, block.column("spans"), size)
            kept = np.flatnonzero(~gone)
            sizes = words.ends[kept] - words.starts[kept] + 1
            line = np.concatenate([words.data, [32]]).astype(np.uint8)[ragged(words.starts[kept], sizes)]
            edges = np.concatenate([[0], np.cumsum(sizes)])
            line[edges[1:] - 1] = 32
            at = edges[np.searchsorted(kept, words.first)]
            shas = [hashlib.sha256(line[a:max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
            total = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(words.first)), pa.array(total[words.first[1:]] - total[words.first[:-1]]), pa.array(shas, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    candidates, spans = repeated_passages(docs, size)
    cut = candidates.select("doc_id", "text").join(spans, "doc_id").mapInArrow(digest, result).select(
        "doc_id", "n_words", F.col("n_removed").alias("removed"), F.col("kept_sha256").alias("sha")).dropDuplicates()
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, result)
    return whole.join(cut, ["doc_id", "n_words"], "left").select(
        "doc_id", "n_words", F.coalesce("removed", "n_removed").alias("n_removed"), F.coalesce("sha", "kept_sha256").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows, columns and other white space stay."""
    @F.udf("string", useArrow=True)
    def cut(text: str, spans: list):
        if text is None or not spans:
            return None
        words = find_words(pa.array([text]))
        spans = pa.array([[{"start": s["start"], "run": s["run"]} for s in spans]], pa.list_(pa.struct([("start", pa.int32()), ("run", pa.int32())])))
        gone = covered_words(words, spans, size)
        at, runs = _runs(gone, np.zeros(len(gone), int))
        data, out, done = text.encode(), [], 0
        for first, n in zip(at.tolist(), runs.tolist(), strict=True):
            out.append(data[done:words.starts[first]])
            done = int(words.starts[first + n]) if first + n < len(gone) else int(words.ends[-1])
        return b"".join([*out, data[done:]]).decode()

    candidates, found = repeated_passages(docs, size)
    spans = save(found, "repeated-spans")
    drop_saved(candidates)
    spans = spans.select(F.col("doc_id").alias("_of"), F.col("spans").alias("_spans"))
    docs = docs.join(spans, F.col("doc_id") == F.col("_of"), "left")
    return docs.withColumn("text", F.coalesce(cut(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans"), F.col("text"))).drop("_of", "_spans")
