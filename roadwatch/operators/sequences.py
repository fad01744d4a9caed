"""Skew-safe scans over each key's reports in time order.

A plain ``Window.partitionBy(key).orderBy("time")`` sends every report of a
key to one task. Some keys are hot: the shared vehicle id 0 carries a tenth of
all reports here, and one key may carry far more elsewhere. The scans below
never hold more than a bounded slice of one key in a task:

1. Reports are first pre-aggregated to one *point* per (key, time) with
   map-side partial aggregation, so copies of a report collapse before the
   shuffle.
2. Points are split by key and time bucket (``bucket_seconds`` wide). Times
   are integer seconds, so a (key, bucket) partition holds at most
   ``bucket_seconds`` points, however hot the key.
3. What crosses a bucket edge travels in small per-bucket summaries: context
   copies of the points just before the edge for gap sessions, and the last
   ``n`` points of earlier buckets for look-backs.

The per-key stage then works on one row per bucket (or per session piece), so
its size follows the time span of a key, not its number of reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
# Rows repeated more often than this are expanded in pieces spread across tasks.
EXPAND_CHUNK = 10000

Merge = Sequence[tuple]


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of it when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _merge_exprs(merge: Merge) -> list[Column]:
    """Aggregates that merge partial columns; each spec is (name, how[, order_col])."""
    exprs = []
    for spec in merge:
        name, how = spec[0], spec[1]
        if how == "sum":
            exprs.append(F.sum(name).alias(name))
        elif how == "min":
            exprs.append(F.min(name).alias(name))
        elif how == "max":
            exprs.append(F.max(name).alias(name))
        elif how == "min_by":
            exprs.append(F.min_by(name, spec[2]).alias(name))
        else:
            raise ValueError(f"unknown merge {how!r} for {name}")
    return exprs


def _session_pieces(points: DataFrame, keys: list[str], gap: int, time_col: str, bucket_seconds: int) -> DataFrame:
    """Points with ``_bucket`` and ``_local``: the start of their session when it
    begins inside the bucket, else null (the session came from an earlier bucket)."""
    if bucket_seconds <= gap:
        raise ValueError("bucket_seconds must exceed the session gap")
    t = F.col(time_col).cast("long")
    bucket = F.floor(t / F.lit(bucket_seconds)).cast("long")
    # Points within `gap` of the next bucket's start are copied there as context,
    # so the first point of every bucket sees its predecessor when it matters.
    near_next = t >= (bucket + 1) * F.lit(bucket_seconds) - F.lit(gap)
    shifts = F.when(near_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    placed = points.withColumn("_shift", F.explode(shifts)).withColumn("_bucket", bucket + F.col("_shift"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    own = F.col("_shift") == 0
    prev = F.lag(F.col(time_col)).over(w)
    is_start = own & (prev.isNull() | (t - prev.cast("long") > F.lit(gap)))
    marked = placed.withColumn("_start", F.when(is_start, F.col(time_col)))
    marked = marked.withColumn(
        "_local", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return marked.where(own).drop("_shift", "_start")


def _piece_starts(pieces: DataFrame, keys: list[str]) -> Column:
    """Session start of a piece: its own start, else the last start before it."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_bucket"), F.col("_local").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last("_local", ignorenulls=True).over(w)


def gap_sessions(
    points: DataFrame,
    keys: Sequence[str],
    gap: int,
    merge: Merge = (),
    time_col: str = "time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Merge each key's points into sessions cut where consecutive times differ
    by more than ``gap``; a difference of exactly ``gap`` joins.

    ``points`` holds one row per (keys, time) with partial aggregate columns;
    ``merge`` names how each of them combines (sum, min, max, or min_by with an
    order column, which must itself be merged by min). Returns one row per
    session: the keys, ``start_time``, ``end_time`` and the merged columns.
    """
    keys = list(keys)
    pieces = _session_pieces(points, keys, gap, time_col, bucket_seconds)
    partial = pieces.groupBy(*keys, "_bucket", "_local").agg(
        F.max(time_col).alias("_last"), *_merge_exprs(merge)
    )
    partial = partial.withColumn("start_time", _piece_starts(partial, keys))
    return partial.groupBy(*keys, "start_time").agg(F.max("_last").alias("end_time"), *_merge_exprs(merge))


def gap_session_labels(
    points: DataFrame,
    keys: Sequence[str],
    gap: int,
    time_col: str = "time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``points`` with ``start_time``: the first time of the gap session each lies in.

    A (keys, time) may have several points. Sessions are found from keys and times
    alone. Each is then announced by a row in every bucket that it reaches, so a
    point finds its start in its own bucket, and all columns are shuffled once.
    """
    keys = list(keys)
    bucket = lambda time: F.floor(F.col(time).cast("long") / F.lit(bucket_seconds)).cast("long")
    sessions = gap_sessions(points.select(*keys, time_col), keys, gap, (), time_col, bucket_seconds)
    starts = sessions.select(
        *keys, F.col("start_time").alias(time_col), F.col("start_time").alias("_start"),
        F.explode(F.sequence(bucket("start_time"), bucket("end_time"))).alias("_bucket"),
    )
    placed = points.withColumn("_bucket", bucket(time_col)).unionByName(starts, allowMissingColumns=True)
    # The row that announces a session comes before the points of the same time.
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(time_col), F.col("_start").asc_nulls_last())
    start = F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("start_time", start).where(F.col("_start").isNull()).select(*points.columns, "start_time")


def previous_elements(
    points: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    payload: Sequence[str],
    n: int,
    time_col: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    bucket_col: str | None = None,
) -> DataFrame:
    """Attach ``_prev``: the up to ``n`` points before each point of its key, in
    ascending order, as structs of ``order_cols`` then ``payload``.

    ``points`` must be distinct on (keys, order_cols) and hold no other
    columns than keys, order columns, payload and ``bucket_col``. By default
    the first order column is the integer time that buckets the key; a
    ``bucket_col`` given instead must not decrease along the order. Look-backs cross bucket edges
    through each bucket's last ``n`` points, carried over the ``n`` buckets
    before it (every non-empty bucket holds at least one point).
    """
    keys, order_cols, payload = list(keys), list(order_cols), list(payload)
    time_col = time_col or order_cols[0]
    fields = order_cols + payload
    if bucket_col is None:
        bucket = F.floor(F.col(time_col) / F.lit(bucket_seconds)).cast("long")
    else:
        bucket = F.col(bucket_col).cast("long")
    # Both branches below read the same (keys, bucket, element) rows, so Spark
    # shuffles them once and reuses the exchange.
    base = points.select(*keys, bucket.alias("_bucket"), F.struct(*[F.col(c) for c in fields]).alias("_elem"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(f"_elem.{c}") for c in order_cols])
    ranked = base.withColumn("_inb", F.collect_list("_elem").over(w.rowsBetween(-n, -1)))
    last = base.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_bucket"))
    )
    tails = (
        last.where(F.col("_rn") > F.col("_cnt") - F.lit(n))
        .groupBy(*keys, "_bucket")
        .agg(F.array_sort(F.collect_list("_elem")).alias("_tail"))
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-n, -1)
    carry = tails.select(*keys, "_bucket", last_n(F.flatten(F.collect_list("_tail").over(wb)), n).alias("_carry"))
    # A null-safe join keeps keys with nulls and adds no not-null filters that
    # would make the two branches differ.
    carry = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_bucket").alias("_c_bucket"), "_carry")
    cond = [ranked[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys] + [ranked["_bucket"].eqNullSafe(carry["_c_bucket"])]
    joined = ranked.join(carry, cond, "inner")
    return joined.select(
        *[ranked[k] for k in keys],
        *[F.col(f"_elem.{c}").alias(c) for c in fields],
        last_n(F.concat("_carry", "_inb"), n).alias("_prev"),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for shuffles that must not be coalesced."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting and setting.isdigit() else spark.sparkContext.defaultParallelism


def expand_copies(df: DataFrame, copies_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``copies_col`` times (rows with none vanish) and drop the column.

    Each row is first cut into pieces of at most ``chunk`` copies, and the
    pieces are hash-spread over tasks before they are expanded, so one huge
    group of copies does not land in a single task. This costs one shuffle of
    the (unexpanded) rows.
    """
    m = F.col(copies_col).cast("long")
    size = F.lit(chunk).cast("long")
    pieces = df.where(m > 0).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((m - 1) / size)))
    )
    pieces = pieces.withColumn(copies_col, F.least(size, m - F.col("_piece") * size))
    spread = pieces.repartition(shuffle_partitions(df.sparkSession), *[F.col(c) for c in pieces.columns])
    expanded = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies_col))))
    return expanded.drop("_copy", "_piece", copies_col)
