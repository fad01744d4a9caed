"""Remove lines that a site repeats on many of its pages.

Menus, notices and footers repeat within a site, and what is boilerplate on one
site may be content on another. So lines are judged by the share of a site's
pages that contain them. Copies of a page, exact or slightly changed, repeat
their content as well; only pages with text of their own are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored, table

#: A line on a larger share of a site's pages is boilerplate ...
MOST_PAGES = 0.05
#: ... if so many pages have it; two may share a passage, three repeat a line.
LEAST_PAGES = 3
#: On few pages a share says little: it counts as low as it may be, so many standard errors down.
DOUBT = 2.5
#: A page is counted if so much of its text does not repeat ...
OWN_TEXT = 0.1
#: ... where a line repeats if this many characters at its beginning or its end do: one changed word leaves one of them.
END = 32


def _inner(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _key(line: Column) -> Column:
    """What makes lines equal: their text without white space around it; null for a blank line."""
    inner = _inner(line)
    return F.when(inner != "", F.xxhash64(inner))


def _ends(line: Column) -> Column:
    """Keys of a line's beginning and end; those of a short line are its own."""
    inner = _inner(line)
    return F.array(_key(F.left(inner, F.lit(END))), _key(F.right(inner, F.lit(END))))


def _surely(found: Column, pages: Column) -> Column:
    """The least share of a site's pages that a line on ``found`` of them stands for (Wilson's bound)."""
    share, doubt = found / pages, DOUBT**2 / pages
    return (share + doubt / 2 - DOUBT * F.sqrt(share * (1 - share) / pages + doubt / pages / 4)) / (1 + doubt)


def _frequent(seen: DataFrame, pages: DataFrame, most_pages: float, least_pages: int, name: str) -> DataFrame:
    """For each site, the keys that are surely on more than a share of its pages.

    ``seen`` has the keys of each page with the page's hash, so equal pages count once.
    A site has at most 1 / most_pages times as many of them as a page of it has keys.
    """
    pages = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    found = seen.where("line is not null").distinct().groupBy("site", "line").agg(F.count("*").alias("found"))
    found = found.where(F.col("found") >= least_pages).join(pages, "site").where(_surely(F.col("found"), F.col("pages")) > most_pages)
    return stored(found.groupBy("site").agg(F.collect_list("line").alias("lines")), name)


def without_boilerplate(
    documents: DataFrame, site: str = "source", most_pages: float = MOST_PAGES, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Drop boilerplate lines from ``text``; all columns and rows stay.

    ``documents`` needs ``text`` and the column named by ``site``.
    Lines end at line feeds and are compared without white space around them.
    A line goes where at least ``least_pages`` pages of the site, and surely a
    larger share of them than ``most_pages``, contain it (see ``DOUBT``): 3 of 3 or 50 of
    500 are enough for a twentieth, 3 of 20 are not. Several times in a page count
    once, and all of them go. Equal pages count as one, and pages with no
    more than ``OWN_TEXT`` of their text to themselves are copies and do not
    count. Blank lines stay. A page on which no other line would be left keeps
    its text. A null text stays null. Documents without a site form one of their
    own.
    """
    place = F.coalesce(F.xxhash64(site), F.lit(0))
    slim = documents.select(place.alias("site"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("text"))
    keys = F.array_distinct(F.flatten(F.transform("text", lambda line: F.array_append(_ends(line), _key(line)))))
    seen = slim.select("site", "page", F.explode(keys).alias("line"))
    repeated = _frequent(seen, slim, most_pages, least_pages, "repeated-lines").withColumnRenamed("lines", "repeated")

    def length(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(_inner(line)))

    own = F.filter("text", lambda line: ~F.arrays_overlap("repeated", F.array_compact(_ends(line))))
    # On a site where nothing repeats, nothing goes either.
    counted = slim.join(repeated, "site").where(length(own) > OWN_TEXT * length(F.col("text")))
    shared = F.array_intersect(F.transform("text", _key), "repeated")
    counted = stored(counted.select("site", "page", shared.alias("lines")), "counted-pages")
    seen = counted.select("site", "page", F.explode("lines").alias("line"))
    dropped = _frequent(seen, counted, most_pages, least_pages, "boilerplate-lines")
    dropped = dropped.withColumnRenamed("lines", "dropped").alias("b")
    found = documents.select(F.struct("*").alias("d"), place.alias("place")).join(dropped, F.col("place") == F.col("b.site"), "left")
    # A page's lines are looked up together; few of them are in the site's list.
    gone = F.array_intersect(F.transform(F.split("d.text", "\n"), _key), "b.dropped")
    found = found.select("d", gone.alias("gone"))
    kept = F.filter(F.split("d.text", "\n"), lambda line: ~F.coalesce(F.array_contains("gone", _key(line)), F.lit(False)))
    found = found.select("d", F.when(F.size("gone") > 0, F.array_join(kept, "\n")).alias("rest"))  # computed once
    text = F.when(F.btrim("rest", F.lit(" \t\r\n")) != "", F.col("rest")).otherwise(F.col("d.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def boilerplate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return without_boilerplate(table(spark, tables_dir, "documents"))
