"""Learnt scores: held-out accuracy, calibration, and odd documents."""

import math

import numpy as np
import pyarrow as pa
import pytest

from roadwatch.llm import pseudo_likelihood as pl
from roadwatch.llm.quality import good_documents, isotonic, quality_scores
from roadwatch.llm.toxicity import toxicity_scores
from roadwatch.llm.words import ALPHANUMERIC, words_of
from tests.llm.conftest import documents_df, sentence


def test_quality_on_held_out_documents(spark, draw, odd_documents):
    rows, labels = [], []
    for i in range(900):
        text = sentence(draw, draw.choice([20, 100, 400])) + "."
        if i % 4 == 0:
            text = draw.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), (text.split()[0] + " ") * 90])
        rows.append((i, text, "en", "a"))
        labels.append((i, int(i % 4 > 0)))
    labels.append((3, None))
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    got = quality_scores(documents_df(spark, rows), marks).collect()
    held = [r for r in got if r.held_out]
    assert 200 < len(held) < 400
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    odd = quality_scores(odd_documents, marks).collect()
    assert len(odd) == odd_documents.count() and not any(math.isnan(r.score) for r in odd)


def test_quality_without_labels_or_documents(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(odd_documents, none).collect()} == {0.5}
    assert good_documents(odd_documents, none).exceptAll(odd_documents).count() == 0
    assert quality_scores(no_documents, none).count() == 0


def test_isotonic_pools_falling_neighbours():
    x, y = isotonic([(0.0, 1, 0.2), (1.0, 1, 0.6), (2.0, 3, 0.2), (3.0, 1, 0.9)])
    assert np.allclose(x[1:-1], [0, 1.75, 3]) and np.allclose(y[1:-1], [0.2, 0.3, 0.9])


# Made-up insults stand in for real ones.
INSULTS = ["grumblehead", "wobblebrain", "mudface", "snortling"]


def test_toxicity_chain_on_held_out_documents(spark, draw, odd_documents, no_documents):
    rows, labels = [], []
    for i in range(800):
        words = sentence(draw, draw.choice([15, 80, 300])).split()
        toxic, threat = i % 5 == 0, i % 10 == 0
        for word in draw.sample(INSULTS, 2) * toxic + ["beware"] * threat:
            words.insert(draw.randrange(len(words)), word.upper() + "!")
        rows.append((i, " ".join(words), "en", "a"))
        if i < 500:
            labels.append((i, int(toxic), int(threat)))
    marks = spark.createDataFrame([*labels, (1, None, 0)], "doc_id long, insult int, threat int")
    got = {r.doc_id: r for r in toxicity_scores(documents_df(spark, rows), marks, ("insult", "threat")).collect()}
    for i in range(500, 800):
        assert got[i].insult == (i % 5 == 0) and got[i].threat == (i % 10 == 0)
    odd = toxicity_scores(odd_documents, marks, ("insult", "threat"))
    assert odd.count() == odd_documents.count() and odd.where("insult or threat").count() == 0
    assert toxicity_scores(no_documents, marks, ("insult",)).count() == 0
    assert {r.insult_chance for r in toxicity_scores(odd_documents, marks.limit(0), ("insult",)).collect()} == {0.5}


def test_pseudo_likelihood_prefers_the_order_it_learnt(spark, draw):
    cycle = [f"step{i}" for i in range(12)]
    rows = [(i, " ".join((cycle * 12)[i % 12 : i % 12 + 100]), "en", "a") for i in range(300)]
    mixed = draw.sample(rows[0][1].split(), 100)
    rows.append((1000, " ".join(mixed), "en", "a"))
    got = {r.doc_id: r for r in pl.pseudo_likelihood(documents_df(spark, rows)).collect()}
    assert got[0].n_words == got[1000].n_words == 100
    assert got[0].mean_log_probability > got[1000].mean_log_probability + 1


def test_shuffled_content_words_score_lower(spark, draw):
    """Made-up words of one length, all rarer than the frequent ones, in a fixed order and shuffled."""
    frequent = " ".join(f"f{i}" for i in range(pl.FREQUENT))
    content = [f"word{i:03}" for i in range(200)]
    rows = []
    for i in range(800):
        at = draw.randrange(200)
        rows.append((i, " ".join((content * 2)[at : at + 150]) + " " + frequent, "en", "a"))
    for i in range(10):
        words = rows[i][1].split()[:150]
        rows.append((1000 + i, " ".join(draw.sample(words, 150)) + " " + frequent, "en", "a"))
    got = {r.doc_id: r.mean_log_probability for r in pl.pseudo_likelihood(documents_df(spark, rows)).collect()}
    assert all(got[i] > got[1000 + i] + 0.5 for i in range(10))


def test_every_word_of_the_corpus_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(pl, "FIRST_DOCUMENTS", 1)
    docs = documents_df(spark, [(i, "a b c d " * 200, "en", "a") for i in range(100)])
    pl.prepare_workers(spark)
    slim = docs.select("doc_id", "text")
    constants = pl.train(slim, pl.vocabulary(slim)[0]).weights[3][:4]
    # A word that is never a target becomes less likely than the others with each step.
    assert np.ptp(constants) < 0.003


def test_pseudo_likelihood_is_a_sum_over_hidden_words():
    texts = pa.array(["a b c a", None, "b"])
    words = next(words_of(texts, ALPHANUMERIC))
    hashes = np.unique(words.hashes)
    known = pl.Vocabulary(hashes, np.arange(len(hashes)), np.zeros(len(hashes)), np.zeros(pl.SHARED))
    classes, _ = known.look_up(words)
    around = pl.gaps(classes, words.text_of_word())
    end = pl.CLASSES
    a, b, c = classes[:3]
    assert around.T.tolist() == [[end, end, b, c], [end, a, c, a], [a, b, a, end], [b, c, end, end], [end] * 4]
    logs = pl.Network().log_probability(around, classes)
    every = [pl.Network().log_probability(around, np.full(5, k)) for k in range(pl.CLASSES)]
    assert np.allclose(np.exp(every).sum(0), 1, atol=1e-4) and (logs < 0).all()


def test_counts_of_words_that_are_not_sent_to_the_tasks(spark, draw, monkeypatch):
    rows = [(i, sentence(draw, 60), "en", "a") for i in range(200)]
    every = {r.doc_id: r.log_probability for r in pl.pseudo_likelihood(documents_df(spark, rows)).collect()}
    monkeypatch.setattr(pl, "KNOWN", pl.FREQUENT + 10)
    few = {r.doc_id: r.log_probability for r in pl.pseudo_likelihood(documents_df(spark, rows)).collect()}
    assert few == pytest.approx(every, rel=1e-4)


def test_pseudo_likelihood_of_odd_documents(odd_documents, no_documents):
    got = pl.pseudo_likelihood(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert all((r.mean_log_probability is None) == (r.n_words == 0) and math.isfinite(r.log_probability) for r in got)
    assert pl.pseudo_likelihood(no_documents).count() == 0
