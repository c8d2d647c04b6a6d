"""Positions within groups that may be very large, without one task per group.

``row_number()`` over a window puts a whole group in one task; a hot map or a
global leaderboard would then be sorted by a single core.  Here the rows are
range-partitioned by the full sort order instead (Spark samples the keys, so
a hot group is split across tasks), each row gets a monotonically increasing
id that encodes its partition and its place in it, and a small table of
per-(group, partition) counts turns that into an exact position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagrun.session import stage_table

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row index


def positions(df: DataFrame, group_cols: list[str], order: list[Column],
              name: str = "position") -> DataFrame:
    """Add a 1-based, gap-free ``name`` within ``group_cols`` following ``order``.

    ``order`` must be a total order within each group (add a unique tie-break).
    """
    keys = [F.col(c) for c in group_cols]
    ordered = df.orderBy(*keys, *order).withColumn("_rid", F.monotonically_increasing_id())
    # Written once: a second evaluation could cut the sorted rows at other places,
    # and its partition numbers would no longer match the first one's.
    ordered = stage_table(ordered.withColumns({
        "_part": F.shiftright(F.col("_rid"), _LOCAL_BITS),
        "_local": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    }), "ranked")
    # One row per (group, partition): a handful per group, whatever its size.
    pieces = (ordered.groupBy(*group_cols, "_part")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_part")
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = ordered.join(pieces.drop("_n"), [*group_cols, "_part"]) if group_cols else \
        ordered.join(pieces.drop("_n"), ["_part"])
    pos = F.col("_before") + F.col("_local") - F.col("_first") + 1
    return joined.withColumn(name, pos.cast("bigint")).drop("_rid", "_part", "_local",
                                                          "_first", "_before")
