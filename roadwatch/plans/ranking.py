"""Competition ranks without a global sort of all rows.

``rank = 1 + number of rows with a greater value``. A window ordered over the
whole table would run in one task. Instead the ranks are computed on the
histogram of distinct values, which is as small as the number of distinct
counts, and joined back on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank", max_rank: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows of ``df`` with a greater value.

    With ``max_rank`` only rows ranked at most that are kept; ties at the
    boundary are all kept.
    """
    histogram = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_rows"))
    greater = F.sum("_rows").over(
        Window.orderBy(F.col(value_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = histogram.select(value_col, (F.coalesce(greater, F.lit(0)) + 1).cast("int").alias(rank_col))
    if max_rank is not None:
        # At most `max_rank` distinct values can rank within it, so this side stays small.
        ranks = F.broadcast(ranks.where(F.col(rank_col) <= max_rank))
    return df.join(ranks, value_col, "inner")
