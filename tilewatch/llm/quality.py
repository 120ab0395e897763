"""Quality rules and n-gram perplexity of documents.

Plain rules count words, symbols and repeats.  Documents that pass them are
judged by their spelling and by their pairs of adjacent words.  Spelling is a
character model of each language: n-grams within words, smoothed by modified
Kneser-Ney discounts, small enough for every task.  Pairs of words grow with
the corpus: those of all documents are counted in sorted tables of hashes, dealt
to tasks by ranges of the hash, and a document is scored by what others hold of
its pairs; a pair seen nowhere else is as probable as its spelling.

Text as its language is written has a spelling within a band; gibberish, symbols
between words or shouting lie above it, monotonous text below.  Words out of
order and gibberish in any script raise the perplexity of pairs.  It has no lower
bound, since copies of a good text lower it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.llm.tables import save
from tilewatch.llm.words import Words, find_words, flat_bytes, hash_windows, hash_words, mix, ragged, text_blocks

ORDER = 4
#: The model of all languages, and its share in a word's probability: quotations in another language stay cheap.
ANY, SHARE = "*", 0.1
_BITS = 6  # of a symbol: a 4-gram is a key below 2**24, which bounds the model
#: Share of spelling in the probability of a pair of words.
SPELT = 0.5
#: Bits of a pair's hash, and how many pairs a task compares at once.
_PAIR_BITS, _PAIRS = 40, 2_000_000
_WHITE = " \t\n\v\f\r"

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _symbols() -> np.ndarray:
    """By byte: 1-26 letters, 27 capitals, 28 digits, 29-31 kinds of signs, above that parts of other letters."""
    out = np.full(256, 31)
    for chars, symbol in (("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 27), ("0123456789", 28), (".,;:'", 29), ("!?()\"-", 30)):
        out[[ord(c) for c in chars]] = symbol
    out[97:123] = np.arange(1, 27)
    out[128:192] = 32 + np.arange(64) % 30
    out[192:] = 62 + np.arange(64) % 2
    return out.astype(np.uint32)


_SYMBOL = _symbols()
_IS_SIGN = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


class Model(NamedTuple):
    """``keys[k]`` are the sorted (k+1)-grams with log probabilities ``logs[k]``;
    ``contexts[k]`` and ``backs[k]`` are their contexts and the logs of what these leave to shorter ones."""

    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backs: list[np.ndarray]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> Model:
    """A modified Kneser-Ney model of distinct ``grams`` of the highest order and their counts."""
    levels = [(np.asarray(grams, np.uint32), np.asarray(counts, float))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a gram
        levels.append(np.unique(levels[-1][0] & np.uint32((1 << _BITS * order) - 1), return_counts=True))
    model = Model([], [], [], [])
    for keys, n in reversed(levels):
        order = np.argsort(keys)
        keys, n = keys[order], n[order].astype(float)
        n1, n2, n3, n4 = (max(1, int((n == i).sum())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
        discount = np.minimum(steps[np.minimum(n, 3).astype(int)], n * 0.9)
        contexts, of = np.unique(keys >> np.uint32(_BITS), return_inverse=True)
        total = np.bincount(of, n)
        back = np.bincount(of, discount) / total
        if model.keys:
            lower = np.exp(log_probability(model, keys & np.uint32((1 << _BITS * len(model.keys)) - 1)))
        else:
            lower = np.full(len(keys), 1.0 / (1 << _BITS))
        logs = np.log((n - discount) / total[of] + back[of] * lower)
        for part, value in zip(model, (keys, logs, contexts, np.log(back)), strict=True):
            part.append(value)
    return model


def log_probability(model: Model, grams: np.ndarray) -> np.ndarray:
    """Log probability of each gram's last symbol after the others."""
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    for order in range(len(model.keys) - 1, -1, -1):
        wanted = grams[left] & np.uint32((1 << _BITS * (order + 1)) - 1)
        at, found = _find(model.keys[order], wanted)
        out[left[found]] += model.logs[order][at[found]]
        left, wanted = left[~found], wanted[~found]
        at, found = _find(model.contexts[order], wanted >> np.uint32(_BITS))
        out[left[found]] += model.backs[order][at[found]]
    out[left] -= np.log(1 << _BITS)
    return out


def word_grams(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some words, one for each byte and one for the end; and how many each word has."""
    sizes = (words.ends - words.starts)[which]
    at = ragged(words.starts[which], sizes)
    ends = np.cumsum(sizes + 1)
    line = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
    inside = np.ones(len(line), bool)
    inside[ends - 1] = False
    line[inside] = _SYMBOL[words.data[at]]
    place = ragged(np.zeros(len(sizes), np.int64), sizes + 1)
    grams = line.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(place[back:] >= back, line[:-back], 0).astype(np.uint32) << np.uint32(_BITS * back)
    return grams, sizes + 1


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64 if flags.dtype != float else float)])
    return total[edges[1:]] - total[edges[:-1]]


def measure(texts: pa.Array) -> tuple[Words, np.ndarray, dict[str, np.ndarray]]:
    """Words of each text, their hashes, and the rules' counts."""
    words = find_words(texts)
    data, offsets = flat_bytes(texts)
    hashes, counts = hash_words(words), np.diff(words.first)
    in_words = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_words, words.starts, 1)
    np.subtract.at(in_words, words.ends, 1)
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)

    owner = np.repeat(np.arange(len(counts)), counts)
    threes = hash_windows(hashes, 3)
    repeated = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(owner[2:] == owner[:-2]) if len(hashes) > 2 else np.zeros(0, int)
    keys = mix(threes[starts], owner[starts].astype(np.uint64)) if len(starts) else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else starts
    for i in range(3):
        repeated[twice + i] = True

    dup_lines = np.zeros(len(counts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        lines = [x for x in (text or "").split("\n") if x.strip(_WHITE)]
        dup_lines[i] = len(lines) - len(set(lines))
    n_repeat = _sums(repeated, words.first)
    return words, hashes, {
        "n_words": counts, "word_chars": _sums(in_words & ((data & 0xC0) != 0x80), offsets), "n_symbols": _sums(_IS_SIGN[data], offsets),
        "n_dup_lines": dup_lines, "n_repeat_words": n_repeat, "base_failed": (counts < 50) | (100 * n_repeat > 50 * counts)}


def _by_language(block: pa.RecordBatch, words: Words, hashes: np.ndarray, rows: np.ndarray):
    """For each language among ``rows``: its name, its rows, their words, the distinct ones and which word is which."""
    langs = np.array([x or "" for x in block.column("lang").to_pylist()])
    for lang in np.unique(langs[rows]):
        own = rows[langs[rows] == lang]
        at = ragged(words.first[own], np.diff(words.first)[own])
        _, example, which = np.unique(hashes[at], return_index=True, return_inverse=True)
        yield str(lang), own, at[example], which


def count_grams(docs: DataFrame) -> tuple[dict[str, Model], int]:
    """A spelling model of each language and one of all together, counted over all
    reference documents; and the number of pairs of adjacent words in all documents.

    A reference document passes the rules and is written in words: signs and
    capitals are rare in it.  Only counts of distinct n-grams are shuffled.
    """
    def count(batches):
        for block in text_blocks(batches):
            words, hashes, rules = measure(block.column("text"))
            n_pairs = int(np.maximum(rules["n_words"] - 1, 0).sum())
            yield pa.RecordBatch.from_arrays([pa.array([ANY]), pa.array([-1]), pa.array([n_pairs])], ["lang", "gram", "n"])
            data, offsets = flat_bytes(block.column("text"))
            capitals = _sums(_SYMBOL[data] == 27, offsets)
            plain = (50 * rules["n_symbols"] < rules["word_chars"]) & (5 * capitals < rules["word_chars"])
            for lang, _, distinct, which in _by_language(block, words, hashes, np.flatnonzero(plain & ~rules["base_failed"])):
                grams, sizes = word_grams(words, distinct)
                keys, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, np.repeat(np.bincount(which), sizes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys, pa.int64()), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(rows.column("lang").to_pylist())
    grams, n = rows.column("gram").to_numpy(), rows.column("n").to_numpy()
    pairs = int(n[grams < 0].sum())
    langs, grams, n = langs[grams >= 0], grams[grams >= 0], n[grams >= 0]
    models = {str(x): kneser_ney(grams[langs == x], n[langs == x]) for x in np.unique(langs)}
    if models:
        together, at = np.unique(grams, return_inverse=True)
        models[ANY] = kneser_ney(together, np.bincount(at, n))
    return models, pairs


def _pack(keys: np.ndarray, rows: np.ndarray, costs: np.ndarray) -> bytes:
    """Ascending keys as differences, their rows and costs in half nats, byte by byte so that they compress."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PAIR_BITS // 8]
    rows = rows.astype("<u4").view(np.uint8).reshape(-1, 4)
    costs = np.minimum(np.rint(2 * costs), 255).astype(np.uint8)[:, None]
    return pa.compress(np.concatenate([steps, rows, costs], axis=1).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = _PAIR_BITS // 8
    planes = np.frombuffer(pa.decompress(packed, n * (width + 5), "zstd", asbytes=True), np.uint8).reshape(-1, n)
    steps, rows = np.zeros((n, 8), np.uint8), np.ascontiguousarray(planes[width:-1].T)
    steps[:, :width] = planes[:width].T
    return np.cumsum(steps.view("<u8")[:, 0]), rows.view("<u4")[:, 0].astype(np.int64), planes[-1] / 2


def gains(keys: np.ndarray, docs: np.ndarray, costs: np.ndarray, pairs: int) -> np.ndarray:
    """How much more probable, as a logarithm, each pair is than by its spelling, given all others of its key.

    ``docs`` ascend.  What a pair's own document holds of it does not count.
    """
    order = np.argsort(keys, kind="stable")
    key, doc = keys[order], docs[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
    in_all, in_own = (np.diff(np.append(np.flatnonzero(x), len(key)))[np.cumsum(x) - 1] for x in (new_key, new_doc))
    seen = np.flatnonzero(in_all > in_own)
    spelt = np.log(SPELT) - costs[order[seen]]
    out = np.zeros(len(keys))
    out[order[seen]] = np.logaddexp(spelt, np.log((1 - SPELT) * (in_all - in_own)[seen] / pairs)) - spelt
    return out


def score_quality(docs: DataFrame, below: float = 1.6, above: float = 1.6) -> DataFrame:
    """The rules' counts, ``log_perplexity`` and ``kept`` of each document.

    ``log_perplexity`` is that of pairs of adjacent words, for each of their
    characters.  ``kept`` is false if the rules fail (``base_failed``: under 50
    words, or over half of them in repeated three-word windows), if the perplexity
    of the spelling is less than the median of that language's documents divided
    by ``below``, or if either perplexity is more than its median times ``above``.
    Null texts have no words and fail; a null language counts as one more language; a document
    whose language has no reference documents is judged by the rules alone.
    Repeated rows are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    models, pairs = count_grams(docs)
    models = docs.sparkSession.sparkContext.broadcast(models)
    parts = max(64, pairs // _PAIRS)
    edges = np.array([(i << _PAIR_BITS) // parts for i in range(parts + 1)], np.uint64)
    result = f"doc_id long, lang string, {RULES}, log_spelling double, log_perplexity double"

    def spell(batches):
        for number, block in enumerate(text_blocks(batches)):
            words, hashes, rules = measure(block.column("text"))
            costs, judged = np.zeros(len(hashes)), np.zeros(block.num_rows, bool)
            for lang, own, distinct, which in _by_language(block, words, hashes, np.flatnonzero(~rules["base_failed"])):
                if lang in models.value:
                    grams, sizes = word_grams(words, distinct)
                    at = np.concatenate([[0], np.cumsum(sizes)])
                    of_word, in_any = (_sums(log_probability(models.value[x], grams), at) for x in (lang, ANY))
                    of_word = np.logaddexp(of_word + np.log(1 - SHARE), in_any + np.log(SHARE))
                    costs[ragged(words.first[own], np.diff(words.first)[own])] = -of_word[which]
                    judged[own] = True
            owner = np.repeat(np.arange(block.num_rows), rules["n_words"])
            left = np.flatnonzero(owner[1:] == owner[:-1])
            sizes, rows, cost = words.ends - words.starts + 1, owner[left], costs[left] + costs[left + 1]
            total = np.bincount(rows, cost - np.log(SPELT), block.num_rows)
            spelling = np.bincount(owner, costs, block.num_rows) / np.maximum(np.bincount(owner, sizes, block.num_rows), 1)
            total[~judged] = spelling[~judged] = np.nan
            scores = pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("lang"), *map(pa.array, rules.values()), pa.array(spelling, from_pandas=True), pa.array(total),
                 pa.array(np.bincount(rows, sizes[left] + sizes[left + 1], block.num_rows))], ["doc_id", "lang", *rules, "log_spelling", "cost", "size"])
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, scores.schema) as stream:
                    stream.write_batch(scores)
                payload = out.getvalue().to_pybytes()
            keys = mix(hashes[left], hashes[left + 1]) >> np.uint64(64 - _PAIR_BITS)
            order = np.argsort(keys, kind="stable")
            keys, rows, cost = keys[order], rows[order], cost[order]
            at = np.searchsorted(keys, edges)
            full = np.flatnonzero(np.diff(at))
            name = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - name, *full.tolist()]), pa.array([name] * (1 + len(full))), pa.array([-1, *np.diff(at)[full].tolist()]),
                 pa.array([payload, *(_pack(keys[a:b], rows[a:b], cost[a:b]) for a, b in zip(at[full], at[full + 1], strict=True))], pa.binary())],
                ["part", "block", "n", "packed"])

    def compare(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return table.select(["block", "n", "packed"])
        counts = table.column("n").to_pylist()
        keys, rows, costs = map(np.concatenate, zip(*map(_unpack, table.column("packed").to_pylist(), counts), strict=True))
        gain = gains(keys, rows + (np.repeat(np.arange(len(counts)), counts) << 32), costs, pairs)
        sizes, packed, at = [], [], 0
        for n in counts:
            sums = np.bincount(rows[at:at + n], gain[at:at + n])
            some, at = np.flatnonzero(sums), at + n
            sizes.append(len(some))
            both = np.concatenate([np.diff(some, prepend=0).astype("<u4"), sums[some].astype("<f4").view("<u4")])
            packed.append(pa.compress(both.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True))
        return pa.table({"block": table.column("block"), "n": pa.array(sizes, pa.int64()), "packed": pa.array(packed, pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        scores, gain = None, []
        for n, packed in zip(table.column("n").to_pylist(), table.column("packed").to_pylist(), strict=True):
            if n < 0:
                scores = pa.ipc.open_stream(packed).read_all()
            elif n:
                planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(4, -1)
                both = np.ascontiguousarray(planes.T).view("<u4")[:, 0]
                gain.append((np.cumsum(both[:n]), both[n:].view("<f4")))
        total = scores.column("cost").to_numpy().copy()
        for rows, sums in gain:
            total[rows] -= sums
        logs = total / np.maximum(scores.column("size").to_numpy(), 1)
        return scores.drop_columns(["cost", "size"]).append_column("log_perplexity", pa.array(logs, from_pandas=True))

    packed = docs.mapInArrow(spell, "part long, block long, n long, packed binary")
    summed = packed.groupBy("part").applyInArrow(compare, "block long, n long, packed binary")
    scored = save(summed.groupBy("block").applyInArrow(finish, result), "document-quality")
    measures = {"log_spelling": "_spelling", "log_perplexity": "_pairs"}
    middles = scored.groupBy(F.coalesce("lang", F.lit("")).alias("_lang")).agg(*(F.percentile_approx(k, 0.5, 10_000).alias(v) for k, v in measures.items()))
    scored = scored.withColumn("_lang", F.coalesce("lang", F.lit(""))).join(F.broadcast(middles), "_lang")
    inside = (F.col("log_spelling") >= F.col("_spelling") - float(np.log(below)))
    for k, v in measures.items():
        inside &= F.col(k) <= F.col(v) + float(np.log(above))
    return scored.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("_lang", "lang", *measures.values(), "log_spelling")
