"""Hard negatives, whitening and toxicity against plain versions, on small made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilewatch.llm import negatives as N
from tilewatch.llm import queries as Q
from tilewatch.llm import whitening as W
from tilewatch.llm.toxicity import fit_machine, learn_toxicity, score_toxicity
from tilewatch.llm.vectors import is_finite

EMBEDDINGS = "vec_id long, embedding array<float>, label int, score double, label_text string"


def odd_vectors(n=260, width=12, seed=4):
    """Made-up vectors in clusters, with repeats, nulls, bad components, other lengths and ties."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(8, width))
    rows = []
    for i in range(n):
        x = (centres[i % 8] + 0.2 * r.normal(size=width)).astype(np.float32).tolist()
        if i % 31 == 3:
            x = rows[-1][1]
        if i % 41 == 5:
            x = [x[:-1] + [float("nan")], x[:-1] + [None], None, x[:-1] + [float("inf")], x[:-3], []][i // 41 % 6]
        rows.append((i * 5, x, None if i % 37 == 8 else i % 10, 1.0, "x"))
    return rows + [rows[40], rows[7]]


def kept(rows):
    """Distinct rows with finite vectors, filled up with zeros to the same length."""
    good = {(i, tuple(v), label) for i, v, label, *_ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    width = max(map(len, (v for _, v, _ in good)))
    return sorted(((i, v + (0.0,) * (width - len(v)), label) for i, v, label in good), key=lambda x: x[0])


def plain_negatives(rows):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), (label + 1) % 10 if i % 7 == 0 else label)
            for i, v, label in kept(rows) if label is not None]
    out = set()
    for a, x, own in rows:
        if a % 100:
            continue
        ranked = sorted((-int(x @ v), i, label) for i, v, label in rows if i != a)
        for s, p, _ in [r for r in ranked if r[2] == own][:5]:
            found = [r for r in ranked if r[2] != own and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(found)}
    return out


def write(spark, folder, rows, schema=EMBEDDINGS, name="embeddings"):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("rows", [odd_vectors(), odd_vectors(900, 5, 9), []])
def test_negatives_equal_brute_force(spark, tmp_path, rows):
    found = Q.embedding_negatives(spark, write(spark, tmp_path, rows))
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows) if rows else [])
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_blocks_do_not_change_negatives(spark):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int).tolist()) for i, v, label in kept(odd_vectors(600))]
    df = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    whole, cut = (N.hard_negatives(df, F.col("vec_id") % 20 == 0, anchor_block=a, row_block=b) for a, b in ((1024, 8192), (7, 50)))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect())) != []


def test_blocks_meet_across_partitions(spark):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int).tolist()) for i, v, label in kept(odd_vectors(600))]
    df = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    whole = sorted(map(tuple, N.hard_negatives(df, F.col("vec_id") % 20 == 0).collect()))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # small shuffles stay in several partitions, as large ones do
    try:
        cut = N.hard_negatives(df, F.col("vec_id") % 20 == 0, anchor_block=7, row_block=50)
        assert sorted(map(tuple, cut.collect())) == whole != []
    finally:
        spark.conf.set(merging, before)


def test_tree_bounds_hold_and_spare_scores():
    r = np.random.default_rng(1)
    points = np.repeat(r.integers(-300, 300, (6, 16)), 20, axis=0) + r.integers(-3, 4, (120, 16))
    scored = []

    def overlaps(anchor, low, high):
        exact = points @ points[anchor]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= 0.9 * exact[anchor]

    for anchor, rows, scores in N.bounded_scores(points[::4], points, lambda a, low, high: overlaps(4 * a, low, high)):
        assert (scores == points[rows] @ points[4 * anchor]).all()
        scored.append(len(rows))
    assert len(scored) == 30 and sum(scored) < 30 * 120 / 4


def test_large_scores_are_exact():
    rows = np.array([[2 ** 30 + 1, 3], [5, 7]])
    assert N._scores(rows, np.array([2 ** 30 - 1, 2])).tolist() == [2 ** 60 + 5, 5 * 2 ** 30 + 9]


@pytest.mark.parametrize("kind", range(4))
def test_eigenvectors_equal_a_library(kind):
    r = np.random.default_rng(kind)
    for n in (1, 2, 3, 17, 64):
        q = np.linalg.qr(r.normal(size=(n, n)))[0]
        values = [r.uniform(0, 9, n), np.repeat(r.uniform(0, 9, n), 4)[:n], np.r_[1e6, np.ones(n)][:n], np.zeros(n)][kind]
        a = (q * values) @ q.T
        a = (a + a.T) / 2
        diagonal, beside, turned = W.tridiagonal(a)
        k = min(8, n)
        found = W.leading_eigenvalues(diagonal, beside, k)
        size = max(values.max(), 1e-300)
        assert np.allclose(found, np.sort(values)[::-1][:k], rtol=0, atol=1e-13 * size * n)
        x = W.eigenvectors(diagonal, beside, found) @ turned.T
        assert np.allclose(x @ x.T, np.eye(k), atol=1e-12)
        assert np.allclose(a @ x.T, x.T * found, rtol=0, atol=1e-12 * size * n)


def test_whitening_equals_a_library(spark, tmp_path):
    rows = odd_vectors()
    got = Q.whitened_vectors(spark, write(spark, tmp_path, rows)).toPandas()
    table = [r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    width = max(len(r[1]) for r in table)
    x = np.array([np.floor(1024 * np.array(r[1] + [0.0] * (width - len(r[1])))).astype(int) + 100000 for r in table])
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for c in range(8):
        own = got[got.component == c + 1].sort_values(["vec_id", "whitened"])
        white = (x - total / n) @ vectors[:, -1 - c] / np.sqrt(values[-1 - c])
        ids = np.array([r[0] for r in table])
        white = white * np.sign(white[np.argmin(ids)] * own.whitened.iloc[0])
        order = np.lexsort((white, ids))
        assert np.allclose(own.whitened, white[order], atol=1e-8)
        assert own.deviation.tolist() == ((n * x - total) ** 2).sum(axis=1)[order].tolist()
        assert np.allclose(own.explained, values[-1 - c] / values.sum())


def test_whitening_without_variance(spark, tmp_path):
    assert Q.whitened_vectors(spark, write(spark, tmp_path / "none", [])).collect() == []
    assert Q.whitened_vectors(spark, write(spark, tmp_path / "one", [(1, [0.5, 1.0], 1, 0.0, "")])).collect() == []
    line = [(i, [float(i), 2.0 * i], 1, 0.0, "") for i in range(9)]
    assert {r.component for r in Q.whitened_vectors(spark, write(spark, tmp_path / "line", line)).collect()} == {1}


def test_finite_vectors(spark):
    rows = [([1.0, 2.0],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(is_finite("v")).collect()] == [True, True, False, False, False, False]


def made_up_texts(n, seed):
    """Invented words; toxic texts hold one of two words from each of two groups, which are harmless apart."""
    r = np.random.default_rng(seed)
    out = []
    for i in range(n):
        insult, group = i % 2, i // 2 % 2
        words = [f"w{x}" for x in r.integers(0, 60, 30)]
        words[3] = f"Insult{r.integers(2)}!" if insult else "plain"
        words[9] = f"group{r.integers(2)}," if group else "other"
        out.append((int(i), " ".join(words), insult * group))
    return out


def test_pairs_of_terms_decide(spark):
    docs = spark.createDataFrame(made_up_texts(1600, 1), "doc_id long, text string, toxic int")
    machine = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), epochs=40, sparse=1e-5)
    new = made_up_texts(400, 2)
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string, toxic int"), machine).collect()}
    right = [(scores[i] >= 0.5) == toxic for i, _, toxic in new]
    assert np.mean(right) > 0.97


def test_toxicity_of_odd_texts(spark):
    """Null, empty and very long texts, repeated rows, and columns named like the result's."""
    schema = "doc_id long, text string, score string, toxic string, terms int"
    rows = [(1, None, "a", "b", 1), (2, "", "a", "b", 1), (3, "?! \n", "a", "b", 1), (None, "bad", "a", "b", 1),
            (5, "good " * 90_000, "a", "b", 1), (6, "BAD.", "a", "b", 1), (6, "BAD.", "a", "b", 1)]
    docs = spark.createDataFrame(rows + [(k, "bad day" if k % 2 else "good day", "", "", 0) for k in range(10, 90)], schema)
    labels = spark.createDataFrame([(k, k % 2) for k in range(10, 90)] + [(1, None), (7, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, learn_toxicity(docs, labels, epochs=60))
    got = [tuple(r) for r in found.collect()]
    assert found.columns == ["doc_id", "score"] and len(got) == len(rows) + 80 and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    assert scores[1] == scores[2] == scores[3] and scores[5] < 0.5 < 0.7 < scores[6] == scores[None]
    assert [s for _, s in score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).where("doc_id < 7").collect()] == pytest.approx([0.001] * 6)


def test_machine_without_rows():
    assert len(fit_machine([], [], np.zeros(0)).weights) == 0


def test_held_out_toxicity(spark):
    """Scores of documents whose labels were not learnt tell toxic ones from others."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    found = Q.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    flagged = found[found.predicted == 1]
    assert flagged.toxic.mean() > 0.95 and flagged.toxic.sum() > 0.6 * found.toxic.sum()
