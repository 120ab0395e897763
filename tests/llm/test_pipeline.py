"""The pipeline's stages on a small made-up table with repeated rows, nulls and clashing column names."""

import re
from collections import Counter

import pytest

import corpus_pipeline as P
from tilewatch.llm import words
from tilewatch.llm.mixing import mix_sources, take_copies
from tilewatch.llm.repeats import digest_kept, remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id int, taken int"
WORD = re.compile(words.WORD)


def made_up(k, n=120):
    """Invented sentences that share no long passage."""
    return " ".join(f"{w}{k}x{i % 17}" if i % 3 else w for i, w in zip(range(n), ["the", "of", "and", "river", "stone", "light", "was"] * n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(i), "en", f"s{i % 2}", 1, "mine", 7, 8) for i in range(12)]
    near = made_up(3).replace("river", "rivers", 1)
    rows += [rows[4], rows[4], (40, made_up(3), "en", "s1", 1, "mine", 7, 8), (41, near, None, None, 1, "mine", 7, 8),
             (50, None, "en", "s0", 0, "mine", 7, 8), (51, "", "en", "s0", 0, "mine", 7, 8), (52, "12 34 !!", "en", "s0", 8, "mine", 7, 8),
             (None, made_up(77), "en", "s0", 1, "mine", 7, 8)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_stages_keep_their_rules(spark, docs):
    before = docs
    after = {}
    for name, stage in P.STAGES[:-1]:
        before = after[name] = stage(spark, before, "").persist()
        assert before.columns == docs.columns and {r.score for r in before.collect()} == {"mine"}
    ids = {name: Counter(r.doc_id for r in df.collect()) for name, df in after.items()}
    assert ids["language"] == Counter([*range(12), 4, 4, 40, 41, None])
    assert ids["near duplicates"] == ids["repeated passages"] == Counter(range(12))
    taken = sum(len(WORD.findall(r.text)) for r in after["source mix"].collect())
    assert abs(taken - 1.5 * 12 * 120) <= 2


def test_repeated_rows_take_their_own_parts(docs):
    mix = mix_sources(docs.where("doc_id is not null"))
    got = Counter()
    for r in take_copies(docs, mix).collect():
        got[r.doc_id] += len(WORD.findall(r.text))
    expected = Counter()
    for r in mix.collect():
        expected[r.doc_id] += r.taken
    assert got == +expected and expected[4] > 0


def test_rows_without_id_keep_their_text(docs):
    whole = {r.text for r in docs.where("doc_id is null").collect()}
    assert {r.text for r in remove_repeats(docs).where("doc_id is null").collect()} == whole
    assert [r.n_removed for r in digest_kept(docs).where("doc_id is null").collect()] == [0]
