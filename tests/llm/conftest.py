"""Small made-up corpora. All texts here are invented for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, odd_tables, scratch, spark, tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw, n, words=2000):
    return " ".join(f"w{min(int(draw.paretovariate(0.6)), words)}" for _ in range(n))


def documents_df(spark, rows):
    """Documents from (doc_id, text, lang, source)."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "é", "﻿a b", "#*$%&|<>", "x" * 50_000, "a b c d e " * 8_000, "\n" * 500, "Tab\tand\rreturn\x0b\x0c end"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and extra columns with clashing names."""
    rows = [(i, t, "en", "a") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here", None, None), (None, None, None, None), (50, "twice the same row", "de", None), (50, "twice the same row", "de", None)]
    rows += [(51, "twice the same row", None, "b")]
    extra = ["score", "kept", "row", "id", "site", "leaf", "epoch", "label", "words", "tokens", "bucket", "D", "rest", "place", "extra", "n_words", "statistics"]
    return documents_df(spark, rows).withColumns({name: F.lit("extra") for name in extra})


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents_df(spark, [])


@pytest.fixture
def draw():
    return random.Random(7)
