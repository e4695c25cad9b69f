"""Global 1-based positions in a sort order, without funnelling all rows into one task.

Rows are range-partitioned on the sort columns, numbered inside each partition, and shifted
by the row counts of the partitions before them.  Only one count per partition (a bounded,
tiny table) is ever gathered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(
    df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add `name`: the 1-based rank of each row by `order` (ties broken by the full order).

    `order` should make rows unique; rows equal in every order column get consecutive,
    arbitrary positions.
    """
    order = list(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    # The numbering and the counts read the same range exchange (reused within the plan;
    # its sampled bounds are deterministic, so a recomputation splits rows the same way).
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total runs over a bounded table.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
