"""Periodic runs and spelling variants against brute force, on made-up words."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadwatch.llm.periodic_runs import COVER, MODULUS, CommonWords, periodic_runs
from roadwatch.llm.spelling import spelling_variants
from tests.llm.conftest import documents_df


def runs(words):
    """Every run, found by comparing each word with the one a period ahead."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def circling_text(draw):
    words = []
    for _ in range(draw.randrange(12)):
        turn = [f"W{draw.randrange(draw.choice([1, 2, 3, 90]))}" for _ in range(draw.choice([1, 2, 3, 5, 9, 14, 40]))]
        words += (turn * draw.choice([1, 1, 2, 3, 4, 12, 30]))[: draw.choice([-1, -2, 1000])]
    return words


def test_runs_equal_brute_force(spark, draw):
    texts = [circling_text(draw) for _ in range(250)]
    texts += texts[:5]
    frame = documents_df(spark, [(i, "\n " + " \t".join(t) + " ", "en", "a") for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in periodic_runs(frame).collect()}
    total = 0
    for i, words in enumerate(texts):
        expected = sorted(runs(words), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in got[i].runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)
        total += len(expected)
    assert total > 100


def test_runs_of_odd_documents(odd_documents, no_documents):
    got = periodic_runs(odd_documents).collect()
    assert len(got) == odd_documents.count()
    texts = {r.doc_id: r for r in got if r.runs}
    assert set(texts) == {9} and [tuple(r) for r in texts[9].runs] == [(0, 40_000, 5)] and texts[9].text == "a b c d e"
    assert all(r.text is not None for r in got)
    assert periodic_runs(no_documents).count() == 0


def test_common_words_between_any_two_places(draw):
    assert {(b - a) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))
    texts = [[draw.randrange(2) for _ in range(n)] * k for n, k in ((3, 50), (40, 4), (0, 1), (1, 1), (90, 2), (90, 2))]
    first = np.cumsum([0, *map(len, texts)])
    common = CommonWords(np.array([w for t in texts for w in t], np.uint64) * np.uint64(977), first)
    pairs = [(t, i, j) for t, words in enumerate(texts) for i in range(len(words)) for j in range(i + 1, len(words))]
    expected = [next((k for k in range(len(w) - j) if w[i + k] != w[j + k]), len(w) - j) for w, i, j in ((texts[t], i, j) for t, i, j in pairs)]
    at = np.array([(first[t] + i, first[t] + j) for t, i, j in pairs])
    assert common.count(at[:, 0], at[:, 1]).tolist() == expected


def distance_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark, draw):
    words = []
    for _ in range(40):
        word = "".join(draw.choice("abné") for _ in range(draw.choice([6, 7, 8, 12])))
        words += [word] * draw.choice([1, 2, 30, 400])
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "É", word[at] * 2]) + word[at + 1 :]
            words += [word] * draw.choice([1, 2, 3, 30])
    # A chain: the first leads to the second, and that to the third.
    words += ["abnabna"] * 2 + ["abnabnan"] * 25 + ["abnabnann"] * 300
    draw.shuffle(words)
    texts = [", ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    n = {w: k for w, k in Counter(words).items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if distance_one(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = {tuple(r) for r in spelling_variants(documents_df(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    assert got == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form[form[w]] for w in n if form[w])


def test_variants_of_odd_documents(odd_documents, no_documents):
    upper = odd_documents.limit(0).unionByName(odd_documents.where("doc_id = 0").withColumn("text", F.lit("ABCDEFG abcdefg ABCDEFGÉ abcdefgé")))
    got = {tuple(r) for r in spelling_variants(odd_documents.unionByName(upper)).collect()}
    assert got == {("abcdefg", None, "abcdefg", 2, 0, None)}
    assert spelling_variants(no_documents).count() == 0
