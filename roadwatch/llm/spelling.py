"""Group spelling variants: rare words that are one letter away from a frequent one.

Comparing all words with each other would take the square of the vocabulary.
Instead every word is seen as a walk through two tries: one of beginnings, one
of endings read backwards. Leaving out one letter leaves a pair of nodes, what
stands before it and what stands after it; a place between two letters is such
a pair as well. Two words are one letter apart exactly when

* both leave the same pair by skipping a letter (it was replaced), or
* one leaves by skipping a letter the pair that the other has at a place
  between two letters (it was inserted or deleted).

The words that meet in a pair differ in one letter at one place, so there are
never more of them than letters, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored

#: Letters of words; only A-Z counts as a-z.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Shorter words are close to too many others.
LEAST_LETTERS = 7
#: A word seen once says too little.
LEAST_COUNT = 2
#: A form is so many times as frequent as its variant.
FORM_RATIO = 10

# Node numbers are hashes of what leads to the node, so words can be numbered
# where they are. Position i skips letter i; ``one`` leaves out repeats of a
# letter in a row, which would give the same shorter word again.
_SKIPS = """transform(sequence(1, length(word)), i -> named_struct(
    'before', xxhash64(left(word, i - 1), 0),
    'after', xxhash64(substring(word, i + 1), 1),
    'skips', true,
    'one', substring(word, i, 1) <> substring(word, i + 1, 1)))"""
_GAPS = """transform(sequence(0, length(word)), i -> named_struct(
    'before', xxhash64(left(word, i), 0),
    'after', xxhash64(substring(word, i + 1), 1),
    'skips', false,
    'one', false))"""

# Members that skip a letter are each other's neighbours; those marked ``one``
# and the word with a gap are neighbours too. Each member gets the number of its
# neighbours and the best of them, so a pair yields as many rows as members.
_NEIGHBOURS = """transform(members, m -> transform(
    array(filter(members, o -> o.word <> m.word and ((o.skips and m.skips) or (o.skips and o.one) or (m.skips and m.one)))),
    others -> named_struct('word', m.word, 'n_near', size(others),
        'best', array_min(transform(others, o -> named_struct('rank', -o.n, 'word', o.word)))))[0])"""


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the words of all texts with enough letters.

    A word is a maximal run of ``LETTERS``; A-Z counts as a-z. A null or empty
    text has none.
    """
    text = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    words = documents.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))


def spelling_variants(
    documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """Neighbours, usual form and root of every word of the corpus.

    ``documents`` needs ``text``; other columns are ignored, repeated rows count
    again. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``
    for each word with at least ``least_letters`` letters and ``least_count``
    occurrences. Near words differ by one inserted, deleted or replaced letter.
    A word's form is the most frequent of them (of several, the first in
    code-point order), if it occurs ``form_ratio`` times as often; else it is
    null. The root is where forms lead to, the word itself if it has none. No
    texts, no rows.
    """
    words = stored(word_counts(documents, least_letters).where(F.col("n") >= least_count), "words")
    judged = stored(_with_forms(words, form_ratio), "word-forms")
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _with_forms(words: DataFrame, form_ratio: int) -> DataFrame:
    places = words.select("word", "n", F.inline(F.expr(f"concat({_SKIPS}, {_GAPS})")))
    pairs = places.groupBy("before", "after").agg(F.collect_list(F.struct("word", "n", "skips", "one")).alias("members"))
    pairs = pairs.where("size(members) > 1")
    near = pairs.select(F.inline(F.expr(_NEIGHBOURS))).where("n_near > 0")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    is_form = -F.col("best.rank") >= form_ratio * F.col("n")
    return words.join(near.withColumnRenamed("word", "near_word"), F.col("word") == F.col("near_word"), "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )


def _roots(judged: DataFrame) -> DataFrame:
    """Where the forms of each word that has one lead to.

    Each round doubles the steps taken. A step multiplies the number of
    occurrences, so a few rounds reach the end.
    """
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots
