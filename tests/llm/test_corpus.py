"""The corpus operations against plain versions of themselves, on small made-up texts."""

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tilewatch.llm import repeats, words
from tilewatch.llm.components import connected_components
from tilewatch.llm.language import count_ngrams, identify, learn_profiles
from tilewatch.llm.mixing import fill_targets, mix_sources
from tilewatch.llm.neighbours import nearest
from tilewatch.llm.packing import pack
from tilewatch.llm import pages
from tilewatch.llm.pages import main_text
from tilewatch.llm.quality import gains, kneser_ney, log_probability, score_quality
from tilewatch.llm.shards import assign_shards
from tilewatch.llm.similar import similar_forest, similar_groups
from tilewatch.llm.token_files import read_tokens, summarize_tokens, write_tokens
from tilewatch.llm.tokens import encoder, read_tokenizer
from tilewatch.session import run_dir, build_session

WORD = re.compile(words.WORD)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rank int"


@pytest.fixture(scope="module")
def spark():
    s = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, odd white space, null, empty and long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(600)]
    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(200), text(70)
    out = [None, "", " \n\t", "one", "one", "One", "a b", "...", "é ÀÉ <|endoftext|> don't 42x", text(9000), base, base]
    for i in range(25):
        near = base.split(" ")
        for _ in range(i % 5):
            near[rng.randrange(len(near))] = "changed"
        out.append(" ".join(near))
        out.append(f"{text(20 * i)}\n{passage} {text(15)}")
    return [(i * 3 % 101, t, None if i % 9 == 0 else "xx", None if i % 7 == 0 else f"s{i % 4}", 0, "extra", i) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_equal_the_pattern(rows):
    texts = [r[1] for r in rows]
    found = words.find_words(pa.array(texts))
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends, strict=True)] == [
        w for t in texts for w in WORD.findall(t or "")]


@pytest.mark.parametrize("size", [1, 2, 3, 20, 30, 50])
def test_windows_of_any_number_of_words(size):
    hashes = np.random.default_rng(4).integers(0, 1 << 63, 61).astype(np.uint64)
    whole = words.hash_windows(hashes, size)
    assert len(np.unique(whole)) == 62 - size
    for total in range(61):
        assert words.hash_windows(hashes[:total], size).tolist() == whole[:max(0, total - size + 1)].tolist()


@pytest.mark.parametrize("period", repeats.COVERS)
def test_covers_hold_every_difference(period):
    cover = repeats.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_encoding_by_word_equals_encoding_whole(rows, tokenizer):
    own = encoder(tokenizer)
    texts = [r[1] or "" for r in rows] + ["Σας ΑΣ, İx é.(x) 中文 's <|startoftext|>a\tb"]
    ids, at = own.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == own.whole.encode(text, add_special_tokens=False).ids


def test_packing_places_each_id_once(docs, empty, rows, tokenizer):
    pieces = pack(docs.union(docs.limit(5)), tokenizer, length=256).toPandas()
    files = pack(empty, tokenizer).count()
    assert files == 0
    sizes = pieces.groupby(["doc_id", "start"]).size()
    assert sizes.max() <= 2  # rows given twice are packed twice
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 256
    once = pack(docs, tokenizer, length=256).toPandas()
    total = once.groupby("doc_id").length.sum()
    assert (total == once.groupby("doc_id").doc_tokens.first()).all() and len(total) == len(rows)


def test_token_files_round_trip(spark, docs, rows, tokenizer):
    path = run_dir(spark, "test-tokens")
    write_tokens(docs, path, tokenizer)
    read, own, before = read_tokens(spark, path), encoder(tokenizer).whole, 0
    ids = {r.doc_id: r for r in read.collect()}
    assert summarize_tokens(read).count() == len(rows)
    for doc_id, text in sorted((r[0], r[1]) for r in rows):
        assert ids[doc_id].ids == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids[doc_id].start == before
        before += ids[doc_id].n_tokens


def test_mix_meets_targets(docs, empty):
    assert fill_targets([10, 10, 0], [5, 1, 1], 25, 2) == [20.0, 5.0, 0.0]
    mix = mix_sources(docs).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all()
    for (_, target), own in mix.groupby(["source_size", "target"]):
        assert abs(own.taken.sum() - target) <= 1
    assert mix_sources(empty).count() == 0


def test_shards_are_even_and_gapless(docs, empty, rows):
    shards = assign_shards(docs, 4).toPandas()
    assert len(shards) == len(rows)
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in shards.groupby("shard"))
    assert assign_shards(empty).count() == 0


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    texts = [f"{i} " + "single " * 40 for i in range(400)]
    for i, copies in enumerate((20, 20, 45)):  # of a shard's fair share about a third, a third and three quarters
        texts += [f"copy {i} " + "again " * 180] * copies
    texts += ["too many " * 100] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = assign_shards(docs, 5).toPandas()
    shards["text"] = [texts[d] for d in shards.doc_id]
    spread = shards.groupby("text").shard.nunique()
    assert spread.pop("too many " * 100) > 1
    assert spread.max() == 1
    sizes = shards.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.1 * sizes.mean()


def test_repeated_passages_equal_brute_force(docs, empty, rows):
    texts, first, expected = {r[0]: WORD.findall(r[1] or "") for r in rows}, {}, {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 49):
            first.setdefault(tuple(texts[d][i:i + 50]), d)
    for d, own in texts.items():
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < d for j in range(i, i + 50)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected[d] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.digest_kept(docs).collect()} == expected
    cut = {r.doc_id: " ".join(WORD.findall(r.text or "")) for r in repeats.remove_repeats(docs).collect()}
    assert {d: hashlib.sha256(t.encode()).hexdigest() for d, t in cut.items()} == {d: e[2] for d, e in expected.items()}
    assert repeats.digest_kept(empty).count() == 0


def test_similar_groups_equal_brute_force(docs, empty, rows):
    sets = {}
    for d, text, *_ in rows:
        own = WORD.findall((text or "").lower() if (text or "").isascii() else text or "")
        sets[d] = {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r[0]: (r[1], r[2]) for r in similar_groups(docs).collect()} == {d: (len(sets[d]), group[d]) for d in sets}
    assert similar_groups(empty).count() == 0


def test_comparing_many_short_texts_holds_little_memory():
    sets = [np.array([k // 2, 10**6 + k // 2], np.uint64) for k in range(3000)]
    tracemalloc.start()
    first = similar_forest(sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (first == np.arange(3000) // 2 * 2).all()
    assert peak < 12 * len(sets)**2


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_languages_are_told_apart(spark, empty):
    texts = [("aa", "the house and the tree with a thing that is there"), ("bb", "der baum und das haus mit einem ding das dort ist")]
    docs = spark.createDataFrame([(i, t, x) for i, (x, t) in enumerate(texts * 5)] + [(98, None, "aa"), (99, "12 ...", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, learn_profiles(docs)).collect()}
    assert [found[i][0] for i in range(10)] == ["aa", "bb"] * 5
    assert found[98] == found[99] == ("und", 0.0)
    assert {r.lang_pred for r in identify(docs, learn_profiles(empty)).collect()} == {"und"}


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    grams, counts = np.unique(rng.integers(0, 6, 3000) | rng.integers(0, 6, 3000) << 6 | rng.integers(0, 3, 3000) << 12, return_counts=True)
    model = kneser_ney(grams, counts)
    for context in (0, int(grams[5]) >> 6, 63 << 6):
        line = np.arange(64, dtype=np.uint32) | np.uint32(context << 6)
        assert np.exp(log_probability(model, line)).sum() == pytest.approx(1, abs=1e-6)


def test_quality_counts(docs, empty, rows):
    found = {r.doc_id: r for r in score_quality(docs).collect()}
    for d, text, *_ in rows:
        own = WORD.findall(text or "")
        threes = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        times = Counter(threes)
        repeated = {i + j for i, t in enumerate(threes) if times[t] > 1 for j in range(3)}
        assert (found[d].n_words, found[d].word_chars, found[d].n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert found[d].base_failed == (len(own) < 50 or 2 * len(repeated) > len(own))
    assert score_quality(empty).count() == 0


def test_words_out_of_order_are_less_probable(spark):
    """Invented documents of common phrases; the last two are one text, as written and with its words shuffled."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(900)]
    phrases = [" ".join(rng.sample(vocabulary, 6)) for _ in range(300)]
    texts = [" ".join(rng.sample(phrases, 30)) for _ in range(120)]
    shuffled = texts[-1].split(" ")
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*texts, " ".join(shuffled)])], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in score_quality(docs).collect()}
    assert found[120].log_perplexity > found[119].log_perplexity + 0.5
    assert all(found[i].kept for i in range(120)) and not found[120].kept


def test_pairs_count_what_other_documents_hold():
    keys, docs = np.array([5, 5, 9, 5, 7], np.uint64), np.array([0, 0, 0, 1, 1])
    found = gains(keys, docs, np.full(5, 20.0), 100)
    once, twice = (np.log(1 + n / 100 * np.exp(20)) for n in (1, 2))
    assert found == pytest.approx([once, once, 0, twice, 0])


def test_main_text_keeps_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy this now and save a lot of money</div><article><h1>A  title</h1>"
            "<p>First &amp; <b>best</b> of a long paragraph with many words.<p>Second one, also with enough words to count.</article>"
            "<div id=comments><p>I disagree with all of this text here</div><footer>end</footer>")
    assert main_text(page) == "A title\nFirst & best of a long paragraph with many words.\nSecond one, also with enough words to count."
    assert main_text(None) == main_text("<script>var x = '<p>';</script>") == ""


@pytest.mark.parametrize("wrapper, inner", [
    *((x, y) for x in ("div class='content-sidebar-wrap'", "form id=aspnetForm", "div role=search") for y in ("article", "main", "div")),
    ("div id=page class='has-comments wide'", "article")])
def test_main_text_inside_a_wrapper_named_like_an_aside(wrapper, inner):
    text = "A long paragraph of the article, with many words in it and hardly a tag."
    page = (f"<body><div><a href=x>Home</a> <a href=y>News</a></div><{wrapper}><nav><a href=z>Up</a></nav><{inner}><p>{text}</p><p>{text} <b>Really</b>.</p></{inner}>"
            f"<div class=sidebar><p>Buy this now</p></div></{wrapper.split()[0]}><footer>end</footer>")
    assert main_text(page) == f"{text}\n{text} Really."


def test_long_comments_do_not_replace_a_short_article():
    comments = "<div id=comments>" + "<article><p>I disagree with all of this text, and at length.</p></article>" * 9 + "</div>"
    assert main_text(f"<body><article><p>A short one.</p></article>{comments}") == "A short one."
    assert main_text(f"<body><div><p>A short one.</p></div>{comments.replace('article', 'div')}") == "A short one."


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 8)).round(3)
    data[200:260] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 8), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [1.0])]
    from pyspark.sql import functions as F

    found = {(r.query_id, r.rank): r.vec_id for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, window=16, block=64).collect()}
    unit = data.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for q in range(0, 300, 50):
        scores = np.round(unit @ unit[q], 12)
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [found[q, r] for r in range(1, 6)] == best


def test_curves_alone_find_neighbours_of_clustered_vectors(spark):
    from pyspark.sql import functions as F

    random = np.random.default_rng(3)
    # Made-up topics: vectors of one lie near each other, in more dimensions than the curves have; some lack the last components.
    data = (random.normal(size=(300, 48))[np.arange(6000) % 300] + 0.3 * random.normal(size=(6000, 48))).astype(np.float32)
    data[::7, 40:] = 0
    rows = [(i, x.tolist()[:40] if i % 7 == 0 else x.tolist()) for i, x in enumerate(data)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, window=64, exact=False)
    found = {(r.query_id, r.vec_id) for r in found.collect()}
    unit = data / np.linalg.norm(data.astype(float), axis=1)[:, None]
    scores = unit[::50] @ unit.T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -2
    best = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found & best) >= 0.9 * len(best)


def test_ratios_find_the_article_where_no_tag_tells(monkeypatch):
    """Menus as long as the article, in elements that are named alike."""
    text = "".join(f"<p>Sentence number {i} of this made-up article has quite a few words in it.</p>" for i in range(12))
    menu = "".join(f"<span><a href='/{i}'><b>Entry</b> <i>number</i> <b>{i}</b></a></span><br><div><a href='/x'>More</a></div>" for i in range(60))
    page = f"<body><div>{menu}</div><div>{text}</div><div>{menu}</div></body>"
    expected = "\n".join(f"Sentence number {i} of this made-up article has quite a few words in it." for i in range(12))
    assert main_text(page) == expected
    monkeypatch.setattr(pages, "content_lines", lambda ratios: np.ones(len(ratios), bool))
    assert main_text(page) != expected


def test_unclosed_elements_take_linear_time():
    start = time.perf_counter()
    assert main_text("<div>x</span></section>" * 50_000)
    assert time.perf_counter() - start < 20  # seconds; many minutes if each line went through all open elements


def test_counting_ngrams_holds_little_memory():
    text = "the quick brown fox jumps over the lazy dog " * 25
    batch = pa.RecordBatch.from_pydict({"text": [text] * 6000, "lang": ["en"] * 6000})
    tracemalloc.start()
    try:
        blocks = [out.to_pydict() for out in count_ngrams([batch])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = sum(n for out in blocks for gram, n in zip(out["gram"], out["n"], strict=True) if gram == ord("w"))
    assert found == 6000 * 25 and peak < 100 << 20
