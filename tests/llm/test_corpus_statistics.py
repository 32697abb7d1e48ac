"""Mixes, language-model scores, token counts, similarity groups, vector search and page texts against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import html_text, language_model, mixing, similar_texts, token_counts, topk
from broadsheet.llm.components import connected_components


def test_mix_takes_each_source_s_target(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(1, 90), ("big", "small", "mid", None)[0 if i % 3 else draw.randint(0, 3)]) for i in range(600)]
    rows += [(1000, None, "big"), (1001, "", "none"), (1002, "a b c", "tiny"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, block_words=32)
    table = got.collect()
    assert len(table) == len(rows) and sorted(table) == sorted(mixing.mix(docs, block_words=32).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in table)
    by = {}
    for r in table:
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by.items())
    total = sum(r.size for r in table)
    assert sum(target for _, target in by) == pytest.approx(total)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_broadcasts_no_table_that_grows_with_the_texts(spark):
    docs = spark.range(300).selectExpr("id doc_id", "repeat('w ', 40) text", "'web' source")
    mixed = mixing.mix(docs, block_words=8)
    mixed.collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    merged = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(merged) == 4 and sum("row#" in line or "block#" in line for line in merged) == 2, plan


def test_targets_share_what_is_above_the_limit(spark):
    sources = spark.createDataFrame([(1, 10, 3), (2, 1000, 1), (3, 20, 2), (4, 0, 1)], "source_id int, source_size long, weight int")
    got = {r.source_id: r.target for r in mixing.word_targets(sources).collect()}
    assert got == {1: 30.0, 2: 940.0, 3: 60.0, 4: 0.0}


def plain_kneser_ney(train, text):
    def triples(t):
        return zip(["</s>", "</s>", *t], ["</s>", *t], [*t, "</s>"])

    counts = [Counter(x for t in train for x in triples(t))]
    counts += [Counter(x[1:] for x in counts[0])]
    counts += [Counter(x[1:] for x in counts[1])]
    discounts = [language_model._discounts(np.array([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])) for c in counts]

    def probability(x):
        if not x:
            return 1 / (len(counts[2]) + 1)
        c, d = counts[3 - len(x)], discounts[3 - len(x)]
        after = [n for y, n in c.items() if y[:-1] == x[:-1]]
        if not after:
            return probability(x[1:])
        return (c[x] - d[min(c[x], 3)] + sum(d[min(n, 3)] for n in after) * probability(x[1:])) / sum(after)

    return sum(math.log10(probability(x)) for x in triples(text))


def test_language_model_equals_a_plain_one(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("a b c d e f g h".split(), weights=range(1, 9), k=draw.randint(0, 30))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = language_model.train(docs)
    ask = ["a b zebra C", "", None, "h h h", texts[3], texts[3]]
    got = language_model.add_log_probability(spark.createDataFrame(list(enumerate(ask)), "doc_id long, text string"), model, ["doc_id"])
    tokens = Counter(w for t in texts for w in [*t.split(), "</s>"])
    total = sum(tokens.values())
    assert model[2].tokens == total
    for r in got.collect():
        text = (ask[r.doc_id] or "").lower().split()
        assert r.score == pytest.approx(plain_kneser_ney([t.split() for t in texts], text)) and r.n_tokens == len(text) + 1
        seen = [tokens[w] for w in [*text, "</s>"]]
        assert r.n_known == sum(n > 0 for n in seen)
        assert r.base_score == pytest.approx(sum(math.log10((n + 0.1) / (total + 0.1 * (len(tokens) + 1))) for n in seen))


def test_language_model_probabilities_add_up(spark):
    docs = spark.createDataFrame([("a b a c",), ("b a",), (None,)], "text string")
    model = language_model.train(docs)
    score = language_model.Scorer(*model)
    ids = [language_model.END, *(w >> np.uint64(16) for w in language_model.words.hash_words(next(
        language_model.words.chunks(language_model.pa.array(["a b c unseen"])))).hash)]
    ids = score.ids(np.array(ids, np.uint64))
    for before in ids:
        for first in ids:
            _, p = score.tokens(*(np.array([x] * 5, np.uint64) for x in (before, first)), np.array(ids, np.uint64))
            assert p.sum() == pytest.approx(1.0)


def test_language_model_knows_two_words_before(spark):
    docs = spark.createDataFrame([("a x b",), ("c x d",)] * 20, "text string")
    ask = spark.createDataFrame([("a x b",), ("a x d",)], "text string")
    seen, unseen = (r.score for r in language_model.add_log_probability(ask, language_model.train(docs), ["text"]).sort("text").collect())
    assert seen > unseen + 1


def test_large_counts_and_hashes_are_found_again():
    key = np.unique(np.random.default_rng(4).integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2))
    n = np.arange(len(key)) % 700
    place, there = language_model.find_keys(*language_model.key_arrays(key), key)
    assert there.all() and (language_model.read_counts(*language_model.count_arrays(n), place) == n).all()
    assert not language_model.find_keys(*language_model.key_arrays(key), key + np.uint64(1 << 40))[1].any()


def test_language_model_without_training_text(spark):
    empty = spark.createDataFrame([], "text string")
    got = language_model.add_log_probability(spark.createDataFrame([("a",)], "text string"), language_model.train(empty), []).first()
    assert got.n_known == 0 and math.isfinite(got.score) and math.isfinite(got.base_score)


def test_token_counts_equal_a_search_per_word(spark):
    start = token_counts.WORD_START
    pieces = {start: -3.0, start + b"ab": -2.0, b"ab": -1.5, b"a": -2.0, b"b": -2.5, b"abc": -2.1, b"c": -3.0, "é".encode(): -2.0}

    def tokens(word):
        w = start + word.encode()
        best = [(0.0, 0)]
        for i in range(1, len(w) + 1):
            ways = [(best[i - n][0] + pieces[w[i - n:i]], best[i - n][1] + 1) for n in range(1, i + 1) if w[i - n:i] in pieces]
            best.append(max([(best[i - 1][0] + min(pieces.values()) - 10, best[i - 1][1] + 1), *ways], key=lambda x: x[0]))
        return best[-1][1]

    texts = [None, "", "ab abc abcab é x", "ab ab ab", "abcabcabcab " * 500, "é" * 300]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.add_token_counts(docs, pieces, ["doc_id"]).collect()}
    assert got == {i: sum(map(tokens, (t or "").split())) for i, t in enumerate(texts)}


def plain_groups(texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in texts}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("frequent", [similar_texts.FREQUENT, 1])
def test_similarity_groups_equal_comparing_all_pairs(spark, frequent):
    draw = random.Random(7)
    texts = [(0, None), (1, ""), (2, "one two"), (3, "One Two"), (4, "one two three four five"), (5, "one two three four")]
    shared = " ".join(f"s{i}" for i in range(30))
    for base in range(6):
        words = [f"b{base}x{i}" for i in range(draw.choice([12, 40, 90]))]
        for copy in range(14):
            own = list(words)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = f"new{draw.random()}"
            texts.append((100 * base + 10 + copy, (shared + " " if copy % 5 == 0 else "") + " ".join(own)))
    docs = spark.createDataFrame([*texts, texts[-1], (None, "one two")], "doc_id long, text string")
    got = {r.id: r.component for r in similar_texts.similar_groups(docs, frequent=frequent).collect()}
    assert {i: got.get(i, i) for i, _ in texts} == plain_groups(texts)


def test_no_documents_make_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts.similar_groups(docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (100, 101)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


def test_top_products_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(2)
    m = draw.integers(-3, 4, (60, 5))
    m[10:20] = m[10]
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(m)]
    vectors = spark.createDataFrame(rows + [(99, [1, 2])], "id long, v array<long>")
    got = {}
    for r in topk.top_products(vectors, vectors.filter("id % 9 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 60, 9):
        want = sorted((-int(m[i] @ m[q]), i) for i in range(60) if i != q)[:5]
        assert sorted(got.pop(q)) == [(k, i, -s) for k, (s, i) in enumerate(want, 1)]
    assert not got
    assert topk.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_usable_vectors(spark):
    rows = [([1.0],), ([],), (None,), ([None, 1.0],), ([float("nan")],), ([float("inf")],)]
    assert [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(topk.usable(F.col("v"))).collect()] == [True] + [False] * 5


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt; text", "plain < text"), ("<p>a<p>b", "a\n\nb"), ("a<br>b<hr>c", "a\nb\n\nc"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>Age<tr><td>Al<td>10</table>", "Name  Age\nAl    10"),
    ("<div hidden>no</div><span style='display: none'>no</span><script>'</p>'</script>yes", "yes"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("<a href='x>y'>link</a> on", "link on"), ("x<b>y</b>z<", "xyz<"),
    ("<head><title>T</title><h1>A</h1><p>text", "A\n\ntext"), ("<head> <meta charset=utf-8>\n<title>T</title> text", "text"),
    ("a <svg width='1'/>b <math/>c", "a b c"),
    ("<p title='the hidden cost'>a</p><p class=\"flex hidden md:block\">b</p><p HIDDEN>c</p>", "a\n\nb"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>", "x=2"),
    ("<svg><title>no</title><path d='M0'/><text>one</text><text>two</text></svg> on", "one\ntwo\non"),
    ("<p>Size <select><option>S<option>M</select> <textarea>a &lt;b>\nc</textarea>", "Size\nS\nM\na <b>\nc"),
    ("<xmp><b>a</b>\n  c</xmp>d", "<b>a</b>\n  c\n\nd"),
    ("<div>" * 3000 + "deep", "deep"), ("</p></div>a", "a"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text
