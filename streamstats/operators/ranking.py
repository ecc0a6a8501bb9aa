"""Exact positions within groups without gathering a group into one task.

A window ``row_number() over (partition by g order by o)`` sends every row of a
group to one task, so a group holding a third of the data becomes a third of
the job in one task. :func:`ordered_positions` instead range-partitions the rows
by (group, order) - a hot group spreads over many range partitions - numbers
rows inside each partition, and adds the counts of the earlier partitions of
the same group, taken from a table of at most partitions + groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamstats.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above bit 33, row index below


def ordered_positions(df: DataFrame, group: list[str], order: list[str], name: str = "k") -> DataFrame:
    """``df`` with ``name``: the 0-based position of each row within its group,
    by ``order`` ascending. ``group`` + ``order`` must identify a row."""
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ids = ranged.withColumn("_id", F.monotonically_increasing_id())
    # Cut lineage so that the range bounds and row ids are fixed for both uses below.
    ids = ids.checkpoint()
    ids = ids.withColumn("_pid", F.shiftright("_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    spans = ids.groupBy("_pid", *group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_pid", *group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = ids.join(spans, ["_pid", *group])
    position = F.col("_local") - F.col("_first") + F.col("_before")
    return joined.withColumn(name, position).drop("_id", "_pid", "_local", "_first", "_before")


def running_max(df: DataFrame, group: list[str], position: str, values: dict[str, Column],
                block: int = 1 << 16, sums: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with, for each name in ``values``, the maximum of that column over
    the rows of the same group at or before this row's ``position``, and for each
    name in ``sums`` the sum of that column over them.

    ``position`` is a dense 0-based index within the group (see
    :func:`ordered_positions`). Positions are cut into blocks: a window per
    (group, block) gives the value inside the block, a window over the small
    table of block values gives that of all earlier blocks, and a join
    combines the two; no group is gathered whole into one task.
    """
    sums = sums or {}
    folds = {n: F.max for n in values} | {n: F.sum for n in sums}
    blocked = df.select("*", *[col.alias(f"_v_{n}") for n, col in (values | sums).items()]).withColumn(
        "_blk", F.expr(f"{position} div {int(block)}")
    ).repartition(*group, "_blk")
    inside = Window.partitionBy(*group, "_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    within = blocked.select("*", *[fold(f"_v_{n}").over(inside).alias(f"_in_{n}") for n, fold in folds.items()])
    per_block = blocked.groupBy(*group, "_blk").agg(*[fold(f"_v_{n}").alias(f"_bm_{n}") for n, fold in folds.items()])
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*group, "_blk", *[fold(f"_bm_{n}").over(earlier).alias(f"_pre_{n}") for n, fold in folds.items()])
    joined = within.join(prefix, [*group, "_blk"])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.greatest(F.col(f"_in_{n}"), F.col(f"_pre_{n}")).alias(n) for n in values],
        *[(F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.coalesce(F.col(f"_pre_{n}"), F.lit(0))).alias(n) for n in sums],
    )
