"""Decontamination, near-duplicates and line dedup against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm.boilerplate import without_boilerplate
from roadwatch.llm.components import components
from roadwatch.llm.decontamination import decontaminate, uncontaminated
from roadwatch.llm.near_duplicates import near_duplicates, one_of_each
from roadwatch.llm.tables import ADDED_TOGETHER, added_up, named_vectors, prepare_workers
from tests.llm.conftest import documents_df, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TOKEN = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items):
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - 12)) if words else []:
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for doc, text in docs:
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    ids |= found - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        yield doc, len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_equals_brute_force(spark, draw):
    items = [(i, sentence(draw, draw.choice([1, 3, 12, 13, 14, 30, 60]))) for i in range(30)]
    items += [(30, None), (31, "..."), (None, sentence(draw, 20)), (2, items[5][1]), (10, items[6][1])]
    docs = []
    for i in range(120):
        words = sentence(draw, draw.choice([0, 5, 40, 300])).split()
        for _ in range(draw.choice([0, 1, 2])):
            item = (draw.choice(items)[1] or "").split()
            begin = draw.randrange(len(item) + 1)
            at = draw.randrange(len(words) + 1)
            words[at:at] = item[begin : begin + draw.choice([5, 12, 13, 14, 60])]
        docs.append((i, draw.choice([" ", ", ", "\n"]).join(words).upper() if i % 3 else " ".join(words)))
    frame = documents_df(spark, [(i, t, "en", "a") for i, t in docs])
    got = decontaminate(frame, spark.createDataFrame(items, "item_id long, text string"))
    expected = set(contamination(docs, items))
    assert {tuple(r)[:6] for r in got.collect()} == expected
    assert any(r[5] for r in expected) and not all(r[5] for r in expected)


def test_contamination_of_odd_documents(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "the same"), (2, "a b c d e a b c d e a b c d e")], "item_id long, text string")
    got = decontaminate(odd_documents, items)
    assert got.count() == odd_documents.count()
    assert sorted(r.doc_id for r in got.where("contaminated").collect()) == [9, 50, 50, 51]
    assert decontaminate(odd_documents, items.limit(0)).where("contaminated").count() == 0
    assert decontaminate(no_documents, items).count() == 0
    assert uncontaminated(odd_documents, items).columns == odd_documents.columns


def groups(docs, n, percent=80):
    """Smallest id of each document's group, comparing all pairs."""
    sets = {}
    for doc, text in docs:
        words = TOKEN.findall(lower(text))
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    first = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != first[b]
            first[a] = first[b] = low
    return {(doc, len(sets[doc]), first[doc], first[doc] == doc) for doc in sets}


def test_near_duplicates_equal_brute_force(spark, draw):
    docs = []
    while len(docs) < 240:
        words = sentence(draw, draw.choice([3, 6, 60, 200])).split()
        for _ in range(draw.choice([1, 1, 2, 30])):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 2, 5, 10])):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            docs.append((len(docs), " ".join(copy)))
    draw.shuffle(docs)
    frame = documents_df(spark, [(i, t, "en", "a") for i, t in docs])
    for n in (4, 5):
        got = {tuple(r) for r in near_duplicates(frame, n).collect()}
        assert got == groups(docs, n)


@pytest.mark.parametrize("limit, value", [("BLOCK_SHINGLES", 500), ("BLOCK_DOCUMENTS", 7)])
@pytest.mark.parametrize("hubs", [0, 2])
def test_crowded_buckets_are_compared_in_blocks(spark, draw, monkeypatch, limit, value, hubs):
    """Groups that meet in the same buckets, with members that only some of their group are similar to."""
    monkeypatch.setattr(f"roadwatch.llm.near_duplicates.{limit}", value)
    monkeypatch.setattr("roadwatch.llm.near_duplicates.HUBS", hubs)
    words, docs = sentence(draw, 80).split(), []
    for i in range(90):
        copy = list(words)
        for place in draw.sample(range(80), draw.choice([1, 1, 2, 3, 5])):
            copy[place] = f"new{draw.random()}"
        docs.append((i, " ".join(copy)))
    got = {tuple(r) for r in near_duplicates(documents_df(spark, [(i, t, "en", "a") for i, t in docs]), 4).collect()}
    assert got == groups(docs, 4)


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    got = near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None and r.doc_id != r.component_id} == {51: 50}
    assert all(r.kept for r in got if r.doc_id is None)
    assert near_duplicates(no_documents).count() == 0
    assert one_of_each(odd_documents).columns == odd_documents.columns


def test_stages_judge_texts_and_not_ids(spark, draw):
    a, b, item = (sentence(draw, 60) for _ in range(3))
    rows = [(1, a), (5, a), (5, b), (7, b), (5, item), (8, None), (8, None), (9, item)]
    got = one_of_each(documents_df(spark, [(i, t, "en", "a") for i, t in [*rows, *rows]]))
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == sorted([(1, a), (5, b), (5, item), *[(8, "")] * 4])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = uncontaminated(documents_df(spark, [(i, t, "en", "a") for i, t in rows]), items)
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == sorted((i, t or "") for i, t in rows if t != item)


def test_a_text_that_repeats_one_word_as_an_item_does(spark):
    """Each place of the text fits each place of the item; the pairs must not all be made."""
    text = "again " * 40_000
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    got = decontaminate(documents_df(spark, [(1, text, "en", "a")]), items).first()
    assert (got.n_words, got.n_hit, got.n_items) == (40_000, 40_000, 1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60) if i != 30] + [(5, 5)], "a long, b long")
    assert {(r.node, r.label) for r in components(links).collect()} == {(i, 0 if i <= 30 else 31) for i in range(61)}


def surely(found, pages):
    """The share p for which so few pages as ``found`` lie 2.5 standard errors above, by bisection."""
    low, high = 0.0, found / pages
    for _ in range(60):
        p = (low + high) / 2
        low, high = (p, high) if found / pages - p > 2.5 * (p * (1 - p) / pages) ** 0.5 else (low, p)
    return low


def test_boilerplate_equals_brute_force(spark, draw):
    menu = ["Home | News", "All rights reserved", "\tContact "]
    docs = []
    for i in range(300):
        lines = [sentence(draw, 6) for _ in range(3)] + draw.sample(menu, draw.randrange(3)) + ["", draw.choice(["Yes.", sentence(draw, 3)])]
        draw.shuffle(lines)
        docs.append((i, None if i == 7 else "\n".join(lines), "en", draw.choice(["a", "a", "a", "b", None])))
    docs += [(300 + i, "Home | News\nAll rights reserved", "en", "a") for i in range(3)]
    got = {r.doc_id: r.text for r in without_boilerplate(documents_df(spark, docs), most_pages=0.15, least_pages=5).collect()}
    pages, found = Counter(d[3] for d in docs), Counter()
    for _, text, _, site in docs:
        found.update({(site, line.strip(" \t\r")) for line in (text or "").split("\n")})
    gone = {key for key, n in found.items() if key[1] and n >= 5 and surely(n, pages[key[0]]) > 0.15}
    for doc, text, _, site in docs:
        rest = text and "\n".join(line for line in text.split("\n") if (site, line.strip(" \t\r")) not in gone)
        assert got[doc] == (rest if rest and rest.strip() else text)
    assert ("a", "Contact") in gone and got[300] == "Home | News\nAll rights reserved"


@pytest.mark.parametrize("lines", [2, 12])
def test_near_copies_keep_their_lines_and_are_found(spark, draw, lines):
    """Made-up pages: copies of one text with a word changed in each, among others, all with a menu and a footer."""
    text = [[f"c{draw.randrange(10**6)}" for _ in range(480 // lines)] for _ in range(lines)]
    docs = []
    for i in range(260):
        if i < 60:
            page = [list(line) for line in text]
            page[draw.randrange(lines)][draw.randrange(480 // lines)] = f"changed{i}"
        else:
            page = [[f"p{draw.randrange(10**6)}" for _ in range(12)] for _ in range(4)]
        docs.append((i, "\n".join(["Home", "News", *map(" ".join, page), "All rights reserved"]), "en", "a"))
    cleaned = without_boilerplate(documents_df(spark, docs)).localCheckpoint()
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: "\n".join(t.split("\n")[2:-1]) for i, t, _, _ in docs}
    assert one_of_each(cleaned).count() == 201


@pytest.mark.parametrize("pages", [3, 9, 20, 140, 1000])
def test_a_footer_goes_and_a_quoted_sentence_stays(spark, pages):
    """Whatever the size of the site; on the smallest, three pages are too large a share for a quotation."""
    quote = "\nPreheat the oven to 180 degrees."
    docs = [(i, f"Page {i} tells of matter {i * i}{quote if pages > 9 and i < 3 else ''}", "en", "a") for i in range(pages)]
    pages = documents_df(spark, [(i, f"{t}\nAll rights reserved", *rest) for i, t, *rest in docs])
    assert {r.doc_id: r.text for r in without_boilerplate(pages).collect()} == {i: t for i, t, *_ in docs}


def test_boilerplate_of_odd_documents(odd_documents, no_documents):
    got = without_boilerplate(odd_documents)
    assert got.columns == odd_documents.columns
    assert got.exceptAll(odd_documents).count() == 0 and got.count() == odd_documents.count()
    assert without_boilerplate(no_documents).count() == 0


def test_components_of_links_that_come_out_differently_each_time(spark):
    """Groups of four whose links all lead to one member, another one whenever the links are computed."""

    def star(batches):
        import random

        import pyarrow as pa

        for batch in batches:
            first = [4 * i for i in batch.column(0).to_pylist()]
            centre = [i + random.SystemRandom().randrange(4) for i in first]
            links = [(i + k, c) for i, c in zip(first, centre) for k in range(4) if i + k != c]
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])

    links = spark.range(200).mapInArrow(star, "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, i - i % 4) for i in range(800)}


def test_vectors_of_many_tasks_are_added(spark):
    """More tasks than one step adds up, some of them without rows."""
    prepare_workers(spark)
    rows = spark.range(500).where("id % 7 < 5").repartition(90)

    def share(batches):
        ids = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
        if len(ids):
            yield named_vectors({0: np.array([ids.sum(), 1.0]), 3: np.array([len(ids)])})

    total = added_up(rows.mapInArrow(share, "name int, total binary"))
    wanted = [i for i in range(500) if i % 7 < 5]
    assert total[0][0] == sum(wanted) and total[3][0] == len(wanted) and total[0][1] > ADDED_TOGETHER
    assert added_up(rows.limit(0).mapInArrow(share, "name int, total binary")) == {}
