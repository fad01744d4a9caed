"""Render logged conversations as training texts, without cumulative snapshots.

Chat logs often hold a conversation several times: each request stores all turns
so far. A rolling hash of every conversation's turns shows which conversations
are the beginning of a longer one; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored, table

#: Turn numbers whose running hash is taken in one go; it does not show in the result.
HASHED_TOGETHER = 512


def _fingerprint(*columns: str | Column) -> list[Column]:
    """Two 64-bit hashes of a turn, null values included."""
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("\0null")) if isinstance(c, str) else c for c in columns]
    return [F.xxhash64(F.lit(seed), *whole) for seed in (1, 2)]


def render_conversations(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Render each conversation that does not begin a longer one, as one text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. A conversation's turns are ordered by their number, a turn without a
    number comes just before turn 0, and repeated rows count once. Different texts with one
    turn number stay, in order of role and text. A conversation is left out if
    its turns, numbers included, are the first turns of a longer one; of equal
    ones the smallest ``conv_id`` stays. Rows without a ``conv_id`` belong to no
    conversation and are left out.

    With ``part_turns``, for models that read only so much, a text ends where the turn
    number reaches a multiple of it, and a long conversation has several.

    Returns ``conv_id``, ``part`` (from 0), ``n_turns`` (of the part) and ``text``: each turn
    as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``. In texts and
    roles ``<|`` becomes ``<||``, so that no text can end its own turn; replacing
    ``<||`` by ``<|`` gives the text back. A null role is rendered as ``unknown``, a
    null text as an empty one.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")
    )
    rendered = F.concat(
        F.lit("<|im_start|>"), _escaped(F.coalesce("said.role", F.lit("unknown"))), F.lit("\n"),
        _escaped(F.coalesce("said.text", F.lit(""))), F.lit("<|im_end|>\n"),
    )
    said = rows.join(_longest(rows), "conv_id").select("conv_id", F.struct("turn", "role", "text").alias("said")).distinct()
    part = F.lit(0).cast("long") if part_turns is None else _slice("said.turn", part_turns)
    texts = said.select("conv_id", part.alias("part"), F.struct("said", rendered.alias("text")).alias("said"))
    parts = texts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if part_turns is not None:
        parts = parts.withColumn("part", F.col("part") - F.min("part").over(W.partitionBy("conv_id")))
    return parts.select("conv_id", "part", F.size("said").alias("n_turns"), F.array_join("said.text", "").alias("text"))


def _slice(turn: str, turns: int) -> Column:
    return F.floor(F.coalesce(turn, F.lit(0)) / turns)


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _longest(rows: DataFrame) -> DataFrame:
    """The ids of conversations that are not the beginning of another one."""
    low, high = _fingerprint("turn", "role", "text")
    part = _slice("turn", HASHED_TOGETHER).alias("part")
    hashes = rows.select("conv_id", part, "turn", low.alias("low"), high.alias("high")).distinct()
    # Hashes of a turn include its number, so their exclusive or stands for the turns in order.
    both = [F.bit_xor(c).alias(c) for c in ("low", "high")]
    steps = stored(hashes.groupBy("conv_id", "part", "turn").agg(*both), "turn-hashes")
    # A running hash within each part, then one over the parts: no task orders a whole conversation.
    inside = W.partitionBy("conv_id", "part").orderBy("turn")
    running = steps.select("conv_id", "part", "turn", *[F.bit_xor(c).over(inside).alias(c) for c in ("low", "high")])
    over_parts = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    totals = steps.groupBy("conv_id", "part").agg(*both, F.max("turn").alias("end"))
    totals = totals.select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(over_parts), F.lit(0)).alias(f"{c}_before") for c in ("low", "high")],
        F.max(F.struct("part", "end")).over(W.partitionBy("conv_id")).alias("last"),
    )
    prefixes = stored(
        running.join(totals, ["conv_id", "part"]).select(
            "conv_id",
            F.col("low").bitwiseXOR(F.col("low_before")).alias("low"),
            F.col("high").bitwiseXOR(F.col("high_before")).alias("high"),
            ((F.col("part") == F.col("last.part")) & F.col("turn").eqNullSafe(F.col("last.end"))).alias("whole"),
        ),
        "conversation-prefixes",
    )
    whole = prefixes.where("whole").groupBy("low", "high").agg(F.min("conv_id").alias("conv_id"))
    beginnings = prefixes.where("not whole").select("low", "high").distinct()
    return whole.join(beginnings, ["low", "high"], "left_anti").select("conv_id")


def chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one contains, rendered."""
    return render_conversations(table(spark, tables_dir, "conversations"))
