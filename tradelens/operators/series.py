"""Skew-safe positions and sliding row windows over per-key time series.

A per-symbol window function would put a busy symbol's whole series into one
task. Instead, rows are grouped into blocks of bounded size: first by time
(``time_block_us``), to number rows, then by position (``block_rows``), to
slide windows. Each group holds a bounded number of rows however hot a key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 4096


def with_positions(df: DataFrame, keys: list[str], order: str, time_block_us: int,
                   pos_col: str = "pos") -> DataFrame:
    """Add ``pos``: the 0-based rank of each row within its key by ascending ``order``.

    ``order`` must be a timestamp that is distinct within a key (bar starts,
    days). ``time_block_us`` should bound the rows of one key in one block,
    e.g. ``bar width * 4096``.
    """
    blk = F.floor(F.unix_micros(F.col(order)) / F.lit(time_block_us)).alias("_tblk")
    tagged = df.withColumn("_tblk", blk)
    counts = tagged.groupBy(*keys, "_tblk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_tblk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_tblk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(*keys, "_tblk").orderBy(order)
    ranked = tagged.withColumn("_rn", F.row_number().over(inner))
    return (ranked.join(offsets, [*keys, "_tblk"])
            .withColumn(pos_col, (F.col("_start") + F.col("_rn") - 1).cast("long"))
            .drop("_tblk", "_rn", "_start"))


def sliding_rows(df: DataFrame, keys: list[str], pos_col: str, value: Column, n: int,
                 out_col: str = "x", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For each row with ``pos >= n - 1``, the ``value`` of rows pos-n+1 .. pos, oldest first.

    Rows are split into blocks of ``block_rows`` positions; the last ``n - 1``
    rows of each block are copied into the next, so every window is complete
    inside one block. Rows whose window is short are dropped.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    block_rows = max(block_rows, n)
    base = df.withColumn("_v", value).withColumn("_pblk", F.floor(F.col(pos_col) / block_rows))
    tail = (base.where(F.pmod(F.col(pos_col), F.lit(block_rows)) >= block_rows - (n - 1))
            .withColumn("_pblk", F.col("_pblk") + 1)
            .withColumn("_copy", F.lit(True))) if n > 1 else None
    both = base.withColumn("_copy", F.lit(False))
    if tail is not None:
        both = both.unionByName(tail)
    w = Window.partitionBy(*keys, "_pblk").orderBy(pos_col).rowsBetween(-(n - 1), 0)
    out = (both.withColumn(out_col, F.collect_list("_v").over(w))
           .where(~F.col("_copy") & (F.size(out_col) == n) & (F.col(pos_col) >= n - 1))
           .drop("_v", "_pblk", "_copy"))
    return out


def global_index(df: DataFrame, order: list[str], out_col: str = "index", start: int = 0) -> DataFrame:
    """Number all rows consecutively from ``start`` in ascending ``order``, without a one-task window.

    Rows are range-sorted across partitions and numbered inside each; a
    table of per-partition counts (one row per partition) gives each
    partition's offset. The sorted rows are checkpointed so both uses see
    the same partitions.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (tagged.withColumn("_part", part).join(offsets, "_part")
            .withColumn(out_col, F.col("_off") + local + F.lit(start))
            .drop("_mid", "_part", "_off"))


def dense_rank_global(df: DataFrame, col: str, out_col: str = "rank") -> DataFrame:
    """1-based dense rank of the distinct non-null values of ``col``."""
    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_index(vals, [col], out_col, start=1)
