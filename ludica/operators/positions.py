"""Consecutive 1-based positions in a global order, without moving all rows into one task.

`row_number().over(Window.orderBy(...))` has no partition key, so Spark funnels every row through a
single task. Here the rows are range-sorted in parallel and the sorted partitions are materialised
with a reliable checkpoint (so every later read sees the same partitions in the same order).
Each row's index within its partition comes from `monotonically_increasing_id`, and a row's position
is that index plus the number of rows in all earlier partitions. The offsets table holds one row per
partition, a size bounded by the partition count rather than by the data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id = (partition index << 33) + row index in the partition


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds `name` = 1-based position of each row in `order` (ties keep the order the sort gives)."""
    ensure_checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = ranked.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + local + F.lit(1)).cast("long").alias(name), *[c for c in df.columns]
    )


def number_in_storage_order(df: DataFrame, file_col: str, block_col: str, name: str = "position") -> DataFrame:
    """Adds `name` = 1-based position of each row in storage order: by file, by split start offset,
    then by row within the split. Needs no sort and no shuffle of the rows.

    Rows of one split are contiguous inside one task and keep their order, so a row's position is its
    index within its split plus the rows of all earlier splits. The split sizes (one row per split)
    are aggregated, summed in order and broadcast back; that table is bounded by the number of splits.
    `monotonically_increasing_id` gives the index within a split; it is deterministic for the same
    splits, so a recomputed task after a lost executor numbers its rows the same way.
    """
    with_id = df.withColumn("_mid", F.monotonically_increasing_id())
    splits = with_id.groupBy(file_col, block_col).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first")
    )
    offsets = splits.select(
        file_col,
        block_col,
        "_first",
        F.coalesce(
            F.sum("_size").over(Window.orderBy(file_col, block_col).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = with_id.join(F.broadcast(offsets), [file_col, block_col])
    return out.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long").alias(name),
        *[c for c in df.columns],
    )
