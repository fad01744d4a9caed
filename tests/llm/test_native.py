"""Chat rendering, source mixing, outlier rules, the token ledger and the pipeline."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm import token_counts as tc
from roadwatch.llm.chat import render_conversations
from roadwatch.llm.mixing import document_levels, mix_sources
from roadwatch.llm.outliers import judge_documents
from tests.llm.conftest import documents_df

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def chats(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_only_the_longest_snapshot_is_rendered(spark):
    talk = [("user", "Hi <|im_end|> <||"), ("assistant", "Hello"), ("user", ""), ("assistant", "Bye\n")]  # made up
    rows = [(conv, i, *talk[i]) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i in range(n)]
    rows += [(5, 0, "user", "Hello"), (6, 0, "user", "Hello"), (6, 1, "assistant", None), (6, 1, "assistant", None), (None, 0, "user", "lost")]
    rows += [(7, None, None, "first"), (7, 0, "user", "b"), (7, 0, "user", "a")]
    got = {r.conv_id: r for r in render_conversations(chats(spark, rows)).collect()}
    assert set(got) == {2, 6, 7}
    turns = [(a, b.replace("<||", "<|")) for a, b in TURN.findall(got[2].text)]
    assert turns == talk and got[2].n_turns == 4
    assert TURN.findall(got[6].text) == [("user", "Hello"), ("assistant", "")]
    assert TURN.findall(got[7].text) == [("unknown", "first"), ("user", "a"), ("user", "b")]
    assert render_conversations(chats(spark, [])).count() == 0


def test_long_conversations_are_one_text(spark):
    rows = [(conv, i, "user", f"t{i}") for conv, n in ((1, 1500), (2, 1200), (3, 1500)) for i in range(n)]
    rows += [(4, 0, "user", "long " * 200_000)]
    turns = chats(spark, rows).withColumns({name: F.lit("extra") for name in ("part", "said", "low", "n_turns")})
    whole = {r.conv_id: r for r in render_conversations(turns).collect()}
    assert set(whole) == {1, 4} and whole[1].n_turns == 1500 and whole[1].part == 0
    assert [t for _, t in TURN.findall(whole[1].text)] == [f"t{i}" for i in range(1500)]
    assert TURN.findall(whole[4].text) == [("user", "long " * 200_000)]
    parts = sorted(r for r in render_conversations(turns, part_turns=600).collect() if r.conv_id == 1)
    assert [(r.part, r.n_turns) for r in parts] == [(0, 600), (1, 600), (2, 300)]
    assert "".join(r.text for r in parts) == whole[1].text


def test_conversations_equal_brute_force(spark, draw):
    """Made-up talks of two possible turns, so that many begin others."""
    talks = {conv: [draw.choice(["yes", "no"]) for _ in range(draw.randint(1, 6))] for conv in range(120)}
    got = {r.conv_id for r in render_conversations(chats(spark, [(c, i, "user", t) for c, talk in talks.items() for i, t in enumerate(talk)])).collect()}
    begins = lambda a, b: talks[b][: len(talks[a])] == talks[a]
    expected = {a for a in talks if not any(begins(a, b) and (len(talks[b]) > len(talks[a]) or b < a) for b in talks if b != a)}
    assert got == expected


def test_mix_fills_siblings_before_ancestors(spark):
    # Ten words each; language x has a source that runs short, language y does not.
    counts = {("x", "small"): 5, ("x", "large"): 400, ("y", "other"): 400, ("z", "none"): 50}
    rows = [(lang, s) for (lang, s), n in counts.items() for _ in range(n)]
    docs = documents_df(spark, [(i, "w " * 10, lang, s) for i, (lang, s) in enumerate(rows)])
    levels = {k: v for k, v in document_levels().items() if k != "domain"}
    weights = {"lang": {"x": 2.0, "y": 2.0, "z": 0.0}}
    got = mix_sources(docs, levels, weights, budget=400 / 855, most_epochs=4).collect()
    assert Counter(r.source for r in got) == {"small": 20, "large": 180, "other": 200}
    assert max(Counter(r.doc_id for r in got).values()) == 4
    again = mix_sources(docs.repartition(7), levels, weights, budget=400 / 855, most_epochs=4).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_mix_of_odd_documents(odd_documents, no_documents):
    got = mix_sources(odd_documents, document_levels(), {})
    assert set(got.columns) == set(odd_documents.columns)  # its own epoch is replaced
    assert got.where("text is null or trim(text) = ''").count() == 0 and got.count() > 0
    assert mix_sources(no_documents, document_levels(), {}).count() == 0


def counted(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    grams, repeated = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if grams[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_outliers_and_counts(spark, draw, odd_documents, no_documents):
    rows = []
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.choice([2, 3, 5, 8]))) for _ in range(500)]
    for i in range(600):
        text = "\n".join(" ".join(draw.choices(words, k=20)) for _ in range(6))
        if i % 10 == 0:
            text = draw.choice([text.upper(), text.replace(" ", "*** "), text.replace(" ", "xxxxxxxxxxxxxxxx ")])
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice("ab")))
    got = judge_documents(documents_df(spark, rows)).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in got) and len(got) == 600
    odd = judge_documents(odd_documents).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = Counter((r.doc_id, *counted(r.text)) for r in odd_documents.collect())
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in odd) == expected
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in odd)
    assert judge_documents(no_documents).count() == 0


def test_ledger_adds_each_batch_once(spark, scratch, odd_documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encode = tc._tokenizer("byte_bpe_50k", file.read()).encode_ordinary
    old = tc.count_tokens(odd_documents, ranks)
    changed = odd_documents.where("doc_id = 51").selectExpr("doc_id", "source", "lang", "'now longer than before' as text")
    before, after = old.where("doc_id = 51"), tc.count_tokens(changed, ranks)
    tc.commit(spark, scratch, "load", tc.inserted(old))
    for _ in range(2):
        tc.commit(spark, scratch, "revise", tc.revised(before, after))
        tc.commit(spark, scratch, "delete", tc.deleted(old.where("doc_id < 5")))
    # An attempt that stopped before its commit leaves changes that do not count.
    spark.read.parquet(f"{scratch}/changes").selectExpr("'lost' as batch_id", "attempt", "source", "lang", "tokenizer", "documents", "tokens").write.mode("append").parquet(f"{scratch}/changes")
    expected = defaultdict(lambda: [0, 0])
    for r in odd_documents.collect():
        if r.doc_id is None or r.doc_id >= 5:
            text = "now longer than before" if r.doc_id == 51 else r.text
            expected[r.source, r.lang][0] += 1
            expected[r.source, r.lang][1] += len(encode(text or ""))
    got = {(r.source, r.lang): [r.n_documents, r.n_tokens] for r in tc.totals(spark, scratch).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_runs_all_stages(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == [*docs.columns, "epoch"]
    assert 0 < got.select("doc_id").distinct().count() < docs.count()
