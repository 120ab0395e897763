"""Toxicity by a factorization machine over hashed terms.

A document is described by how large a share of its words each term has.
Terms are words, told apart by a hash of a fixed number of bits.  Besides a
weight for each term, the machine learns a short vector for each, whose inner
products weigh pairs of terms: an insult beside the mention of a group can
count for more, or for less, than the two do apart.

Spark computes the terms of a sample of labelled documents, bounded in size, on
which the machine is fitted.  Every document is then scored by its whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.tables import drop_saved, save
from tilewatch.llm.words import Words, find_words, flat_bytes, hash_words, text_blocks

#: Terms are told apart by this many bits.
BITS = 20
#: Shares are scaled so that a term which is every fiftieth word, or more, has the value 1.
SCALE = 50.0

_SEPARATOR = np.array([not chr(b).isalnum() and b < 128 for b in range(256)])


class Machine(NamedTuple):
    """``places`` maps a hashed term to its row in ``weights`` and ``factors``, or to -1 if it has none."""

    bias: float
    places: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hashed term of each run of letters and digits, and the number of terms of each row."""
    data, offsets = flat_bytes(texts)
    plain = np.where(_SEPARATOR[data], np.uint8(32), data)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(plain))
    words: Words = find_words(plain, lower=True)
    n = np.diff(words.first)
    return np.repeat(np.arange(len(texts)), n), (hash_words(words) >> np.uint64(64 - BITS)).astype(np.int64), n


def _shares(rows: np.ndarray, terms: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each row with its scaled share of the row's ``n`` terms, 1 at most."""
    keys, counts = np.unique(rows * width + terms, return_counts=True)
    rows, terms = keys // width, keys % width
    return rows, terms, np.minimum(SCALE * counts / n[rows], 1.0)


def term_shares(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns of each document with the lists ``terms`` and ``shares`` of its whole text."""

    def describe(batches):
        for batch in text_blocks(batches):
            rows, terms, n = _terms(batch.column("text"))
            rows, terms, shares = _shares(rows, terms, n, 1 << BITS)
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms.astype(np.int32), shares.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *lists], [*kept, "terms", "shares"])

    types = dict(docs.dtypes)
    columns = ", ".join(f"`{c}` {types[c]}" for c in kept)
    return docs.select("text", *kept).mapInArrow(describe, f"{columns}, terms array<int>, shares array<float>")


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the columns of ``values`` by the place ``at``."""
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1)


def _logits(bias: float, weights: np.ndarray, factors: np.ndarray, rows: np.ndarray, x: np.ndarray,
            size: int) -> tuple[np.ndarray, np.ndarray]:
    """Logit of each row, and the sums of its terms' factors; ``weights`` and ``factors`` are those of each entry."""
    scaled = factors * x[:, None]
    total = _sums(rows, scaled, size)
    pairs = 0.5 * ((total ** 2).sum(axis=1) - np.bincount(rows, (scaled ** 2).sum(axis=1), size))
    return bias + np.bincount(rows, weights * x, size) + pairs, total


def fit_machine(terms: list[np.ndarray], shares: list[np.ndarray], toxic: np.ndarray, rank: int = 6, epochs: int = 12,
                batch: int = 128, step: float = 0.3, sparse: float = 1e-4, least_documents: int = 3, seed: int = 12) -> Machine:
    """Fit weights and factors to the labels by adaptive gradient steps over small batches.

    Each step also draws all weights towards 0, by ``sparse`` times its width, so
    terms that tell nothing lose theirs.  Terms that fewer than
    ``least_documents`` of the rows hold take no part.
    """
    random = np.random.default_rng(seed)
    held = np.bincount(np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64), minlength=1 << BITS)
    known = np.flatnonzero(held >= least_documents)
    places = np.full(1 << BITS, -1, np.int32)
    places[known] = np.arange(len(known))
    share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    bias, weights, factors = float(np.log(share / (1 - share))), np.zeros(len(known)), random.normal(0, 0.05, (len(known), rank))
    parts = [(places[t][places[t] >= 0], x[places[t] >= 0].astype(float)) for t, x in zip(terms, shares, strict=True)]
    seen_bias, seen = 1e-8, np.full((len(known), rank + 1), 1e-8)
    for epoch in range(epochs):
        if epoch >= 4:  # most terms have lost their weights by then, and rarely gain them again
            alive = (weights != 0) | factors.any(axis=1)
            parts = [(t[alive[t]], x[alive[t]]) for t, x in parts]
        order = random.permutation(len(parts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.repeat(np.arange(len(chosen)), [len(parts[i][0]) for i in chosen])
            x = np.concatenate([parts[i][1] for i in chosen])
            own, back = np.unique(np.concatenate([parts[i][0] for i in chosen]), return_inverse=True)
            v = factors[own][back]
            logits, total = _logits(bias, weights[own][back], v, rows, x, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[chosen]) / len(chosen)
            slope = (error[rows] * x)[:, None]
            slopes = _sums(back, np.hstack([slope, slope * (total[rows] - v * x[:, None])]), len(own))
            seen[own] += slopes ** 2
            pace = step / np.sqrt(seen[own])
            moved = np.hstack([weights[own][:, None], factors[own]]) - pace * slopes
            moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparse, 0)
            weights[own], factors[own] = moved[:, 0], moved[:, 1:]
            seen_bias += error.sum() ** 2
            bias -= step * error.sum() / np.sqrt(seen_bias)
    return Machine(float(bias), places, weights, factors)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000, entries: int = 20_000_000, **options) -> Machine:
    """Fit a machine to documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1, null rows are left out).

    At most about ``rows`` labels are used, and fewer where their documents have
    more than ``entries`` different terms in total; a hash of ``doc_id`` draws the
    sample.  A document with several labels counts once for each.
    """
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000))
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    part = min(1.0, rows / max(labels.count(), 1))
    chosen = F.broadcast(labels.where(lot < int(part * 1_000_000_000)))
    described = save(term_shares(docs.select("doc_id", "text").join(chosen, "doc_id"), "doc_id", "toxic"), "toxicity-terms")
    held = described.agg(F.sum(F.size("terms"))).first()[0] or 0
    part *= min(1.0, entries / max(held, 1))
    sample = described.where(lot < int(part * 1_000_000_000)).orderBy("doc_id", "toxic", "terms").toArrow()
    drop_saved(described)
    lists = [[x.values.to_numpy() for x in sample.column(c)] for c in ("terms", "shares")]
    return fit_machine(*lists, sample.column("toxic").to_numpy().astype(float), **options)


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` of every document with its ``score`` from 0 to 1.

    A null text counts as empty; a text without known terms has the score that
    the share of toxic documents gives.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def score(batches):
        bias, places, weights, factors = sent.value
        for batch in text_blocks(batches):
            rows, terms, n = _terms(batch.column("text"))
            at = places[terms]
            rows, at, x = _shares(rows[at >= 0], at[at >= 0].astype(np.int64), n, max(len(weights), 1))
            logits, _ = _logits(bias, weights[at], factors[at], rows, x, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -700, 700))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
