"""Mix sources into a training set with given weights.

Sources are the leaves of a tree, such as domain, language and source. A token
budget flows from the root to the leaves in proportion to their weights. Where
a part of the tree cannot use its share, because its texts would repeat too
often, its siblings take over the rest before anything goes back further up.
Each leaf then contributes the start of an endless sequence of epochs, each a
seeded shuffle of its documents, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored, table

#: Times that a document may be used.
MOST_EPOCHS = 4
#: Tokens of the mix, as a share of the corpus.
BUDGET = 1.0
SEED = 17
#: Slices of an epoch's order; only the one in which the budget ends is sorted.
SLICE_BITS = 12

#: Weights among siblings; nodes that are not named have weight 1.
WEIGHTS = {"domain": {"long-form": 1.0, "short-form": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0}}


def words(text: Column) -> Column:
    """Words of a text, a cheap stand-in for tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    budget: float = BUDGET,
    most_epochs: int = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Choose documents so that each node of the tree gets its weight in tokens.

    ``levels`` names the tree's levels from the root down, each with a column
    of ``documents``, which also needs ``doc_id`` and ``text``. ``weights`` gives
    nodes their weight among siblings; 0 leaves a node out. A null level value is
    a node of its own, with weight 1.

    Returns the chosen rows of ``documents`` with all their columns and
    ``epoch``, counted from 0: a document used three times is returned three
    times. (An ``epoch`` column in the input is replaced.) A leaf's last document
    may exceed its budget by a part of that document. Texts without words are
    never chosen.
    """
    leaf = F.to_json(F.struct(*[c.cast("string").alias(f"l{i}") for i, c in enumerate(levels.values())]))
    slim = stored(
        documents.select(
            leaf.alias("leaf"), F.col("doc_id").alias("id"), words(F.col("text")).alias("tokens"),
            *[c.cast("string").alias(f"l{i}") for i, c in enumerate(levels.values())],
        ).where("tokens > 0"),
        "token-counts",
    )
    leaves = slim.groupBy("leaf", *[f"l{i}" for i in range(len(levels))]).agg(F.sum("tokens").alias("tokens"))
    shares = _shares(leaves, [weights.get(name, {}) for name in levels], budget, most_epochs)
    ends = stored(_ends(slim, shares, seed), "leaf-budgets")

    order = _order(F.col("doc_id"), F.col("full"), seed)
    last = F.struct(order.alias("at"), F.col("doc_id").cast("string").alias("id")) <= F.struct("end_at", "end_id")
    times = F.col("full") + F.coalesce(last, F.lit(False)).cast("int")
    kept = [F.col(f"`{c}`") for c in documents.columns if c != "epoch"]
    # Names that no input column has: the budgets travel in one struct beside the document.
    chosen = documents.select(F.struct(*kept).alias("document"), F.struct("doc_id").alias("key"), leaf.alias("leaf"), words(F.col("text")).alias("tokens"))
    return (
        chosen.where("tokens > 0").join(ends, "leaf")
        .select("document", F.col("key.doc_id").alias("doc_id"), "full", "end_at", "end_id")
        .select("document", times.alias("times")).where("times > 0")
        .select("document.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    )


def _order(doc_id: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch: 0 or more, seeded."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_id), 1)


def _shares(leaves: DataFrame, weights: list[dict[str, float]], budget: float, most_epochs: int) -> DataFrame:
    """Tokens for each leaf, level by level from the root."""
    levels = [f"l{i}" for i in range(len(weights))]
    nodes = leaves.withColumn("room", F.col("tokens") * most_epochs)
    for i, named in enumerate(weights):
        weight = F.lit(1.0)
        for value, w in named.items():
            weight = F.when(F.col(f"l{i}") == value, float(w)).otherwise(weight)
        nodes = nodes.withColumn(f"w{i}", weight)
    nodes = nodes.where(" and ".join(f"w{i} > 0" for i in range(len(weights))))
    everything = leaves.agg((F.sum("tokens") * budget).alias("share"))
    room = nodes.agg(F.sum("room").alias("room"))
    given = everything.join(F.broadcast(room)).select(F.least("share", "room").alias("share"))  # a row beside a row
    for i in range(len(levels)):
        path = levels[: i + 1]
        children = nodes.groupBy(*path).agg(F.sum("room").alias("room"), F.first(f"w{i}").alias("weight"))
        if i:
            same = [F.col(f"c.{c}").eqNullSafe(F.col(f"p.{c}")) for c in path[:-1]]
            children = children.alias("c").join(given.alias("p"), same).select("c.*", "share")
        else:
            children = children.join(F.broadcast(given))
        # Filling siblings evenly: in order of room per weight, those that fill up leave the
        # rest to the others; the level at which it ends is the highest that any row computes.
        siblings = W.partitionBy(*path[:-1])
        filled = siblings.orderBy(F.col("room") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("room").over(filled.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
        others = F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing))
        children = children.withColumn("level", (F.col("share") - before) / others)
        level = F.max("level").over(siblings)
        given = children.select(*path, F.least(F.col("room"), F.col("weight") * level).alias("share"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"g.{c}")) for c in levels]
    return nodes.alias("n").join(given.alias("g"), same).select("leaf", "tokens", "share")


def _ends(slim: DataFrame, shares: DataFrame, seed: int) -> DataFrame:
    """For each leaf, its full epochs and the last document of the epoch after them."""
    full = F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int")
    budgets = stored(
        shares.select("leaf", full.alias("full"), (F.col("share") - full * F.col("tokens")).alias("rest")), "leaf-shares"
    )
    ordered = slim.join(budgets, "leaf").where("rest >= 1").select(
        "leaf", "rest", F.col("id").cast("string").alias("id"), "tokens", _order(F.col("id"), F.col("full"), seed).alias("at")
    )
    ordered = ordered.withColumn("slice", F.shiftrightunsigned("at", 63 - SLICE_BITS))
    slices = ordered.groupBy("leaf", "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    earlier = F.coalesce(F.sum("tokens").over(W.partitionBy("leaf").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    last = slices.withColumn("earlier", earlier).where("earlier < rest and earlier + tokens >= rest").select("leaf", "slice", "earlier")
    inside = W.partitionBy("leaf").orderBy("at", "id").rowsBetween(W.unboundedPreceding, -1)
    ends = (
        ordered.join(last, ["leaf", "slice"])
        .withColumn("before", F.col("earlier") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .where("before < rest")
        .groupBy("leaf").agg(F.max(F.struct("at", "id")).alias("end"))
    )
    return budgets.join(ends, "leaf", "left").select("leaf", "full", F.col("end.at").alias("end_at"), F.col("end.id").alias("end_id"))


def document_levels() -> dict[str, Column]:
    """The tree of the documents table: long and short texts, then languages, then sources."""
    form = F.when(F.length("text") >= 10_000, "long-form").otherwise("short-form")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the mix, each with the epochs that use it."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    levels = document_levels()
    mixed = mix_sources(documents, levels, WEIGHTS)
    return mixed.select("doc_id", levels["domain"].alias("domain"), "lang", "source", "epoch")
