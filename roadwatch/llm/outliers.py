"""Reject documents whose statistics are unlike those of their language and source.

A few statistics describe each text. For each language and source, a robust
centre and covariance come from the three quarters of its documents that lie
closest together (the minimum covariance determinant, by concentration steps),
so junk cannot shift the picture of what is normal. Documents far from it, by
Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored, table

#: Share of a group's documents that the estimates rest on.
CORE = 0.75
#: A normal distribution's variance over that of its core, in four dimensions.
CORE_TO_ALL = 1.49
STEPS = 3
#: Squared distance beyond which a document is rejected; a normal one exceeds it once in a million.
FARTHEST = 33.4

# The statistics of the vector, and for each a spread that is always tolerated:
# groups may be small, or have no symbols at all.
TOLERATED = {"v_length": 0.12, "v_symbols": 0.38, "v_capitals": 0.45, "v_repeats": 0.75}
VECTOR = list(TOLERATED)

_BLANK = r"\x20\x09-\x0D"

# Hashes of three words in a row with their places, sorted: equal ones are neighbours.
# transform(array(x), x -> ...)[0] names a value, so that it is computed once.
_REPEATED_WORDS = """transform(array(transform(words, w -> xxhash64(w))), h ->
  transform(array(sort_array(transform(
      if(size(h) < 3, array(), sequence(0, size(h) - 3)),
      i -> named_struct('gram', xxhash64(h[i], h[i + 1], h[i + 2]), 'at', i)))), s ->
    transform(array(sort_array(transform(
        filter(s, (x, k) -> coalesce(get(s, k - 1).gram = x.gram, false) or coalesce(get(s, k + 1).gram = x.gram, false)),
        x -> x.at))), p ->
      aggregate(transform(p, (at, k) -> least(3, coalesce(get(p, k + 1) - at, 3))), 0L, (sum, new) -> sum + new)
    )[0])[0])[0]"""


def text_counts(documents: DataFrame) -> DataFrame:
    """Counts for each text: words and their characters, symbols, repeated lines and words, capitals.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines that
    have a word and equal an earlier line, ``n_repeat_words`` the words in runs
    of three that occur again in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = F.filter(F.split("text", f"[{_BLANK}]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(f"[^{_BLANK}]")))
    return (
        documents.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("text"))
        .select("doc_id", "lang", "source", "text", split.alias("words"), lines.alias("lines"))
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_REPEATED_WORDS).alias("n_repeat_words"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        )
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts of every document, and whether it is kept.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. ``base_failed`` marks texts of fewer than 50 words and those in
    which more than half of the words are repeated; a null or empty text is one
    of them. The others are kept unless they are outliers in their language and
    source; a null language or source is a group like any other. Rows that
    repeat an id are judged one by one.
    """
    share = lambda count, of: F.log1p(100 * F.col(count) / F.greatest(F.col(of), F.lit(1)))
    counts = text_counts(documents).withColumns(
        {
            "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
            "v_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
            "v_symbols": share("n_symbols", "word_chars"),
            "v_capitals": share("n_capitals", "word_chars"),
            "v_repeats": share("n_repeat_words", "n_words"),
            # One key without nulls for the group.
            "site": F.to_json(F.struct("lang", "source")),
        }
    )
    counts = stored(counts, "text-counts")
    judged = counts.where("not base_failed")
    near = _distance(judged.join(_centres(judged), "site"))
    kept = near.withColumn("kept", F.col("distance") <= FARTHEST)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"]
    return kept.select(columns).union(counts.where("base_failed").withColumn("kept", F.lit(False)).select(columns))


def _centres(rows: DataFrame) -> DataFrame:
    """The robust centre of each site and the Cholesky factor of its covariance."""
    slim = rows.select("site", *VECTOR)
    medians = _summary(slim.groupBy("site").agg(*[F.percentile_approx(v, 0.5, 1000).alias(f"m_{v}") for v in VECTOR]), "medians")
    widths = slim.join(medians, "site").groupBy("site").agg(
        *[F.first(f"m_{v}").alias(f"m_{v}") for v in VECTOR],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(v) - F.col(f"m_{v}")), 0.5, 1000)).alias(f"s_{v}") for v in VECTOR],
    )
    diagonal = {(i, j): F.col(f"s_{v}") * F.col(f"s_{v}") if i == j else F.lit(0.0) for i, v in enumerate(VECTOR) for j in range(i + 1)}
    centres = _summary(_factored(widths, diagonal), "centres")
    for _ in range(STEPS):
        near = _distance(slim.join(centres, "site"))
        limits = _summary(near.groupBy("site").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "limits")
        core = near.select("site", "distance", *VECTOR).join(limits, "site").where("distance <= limit")
        pairs = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]
        moments = core.groupBy("site").agg(
            *[F.avg(v).alias(f"m_{v}") for v in VECTOR],
            *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i, j in pairs],
        )
        centres = _summary(_factored(moments, {(i, j): CORE_TO_ALL * F.col(f"c{i}{j}") for i, j in pairs}), "centres")
    return centres


def _summary(sites: DataFrame, name: str) -> DataFrame:
    """Store a table of one row a site in one file before it is joined.

    Spark then sees how small it is, and broadcasts it while it is, instead of
    moving all rows of a site to one task.
    """
    return stored(sites.repartition(1), name)


def _factored(groups: DataFrame, covariance: dict[tuple[int, int], Column]) -> DataFrame:
    """Replace each group's covariance, widened by the tolerated spread, by its Cholesky factor."""
    for i, v in enumerate(VECTOR):
        for j in range(i + 1):
            left = covariance[i, j] + (TOLERATED[v] ** 2 if i == j else 0.0)
            left = reduce(lambda rest, k: rest - F.col(f"f{i}{k}") * F.col(f"f{j}{k}"), range(j), left)
            groups = groups.withColumn(f"f{i}{j}", F.sqrt(left) if i == j else left / F.col(f"f{j}{j}"))
    return groups.select("site", *[f"m_{v}" for v in VECTOR], *[f"f{i}{j}" for i in range(len(VECTOR)) for j in range(i + 1)])


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the site's centre."""
    for i, v in enumerate(VECTOR):
        left = reduce(lambda rest, k: rest - F.col(f"f{i}{k}") * F.col(f"z{k}"), range(i), F.col(v) - F.col(f"m_{v}"))
        rows = rows.withColumn(f"z{i}", left / F.col(f"f{i}{i}"))
    return rows.withColumn("distance", reduce(lambda a, b: a + b, [F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(VECTOR))]))


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(table(spark, tables_dir, "documents"))
