"""Model features from bars: selection, scaling statistics, z-scores, windows and splits.

Per-symbol statistics are partial aggregates joined back on the symbol; the
join is left to the optimizer, which broadcasts the statistics when their
measured size is under the broadcast threshold and otherwise sort-merges with
skew splitting. Windows and ranks go through the bounded blocks of
``series``, never a window over a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefns import duration_micros
from tradelens.operators.series import dense_rank_global, sliding_rows, with_positions

PRICE_COLUMNS = ["low", "high", "open", "close"]
LIVE_FEATURES = ["low", "high", "open"]
DAILY_FEATURES = ["open", "high", "low"]
N_STEPS = 10


def feature_select(bars: DataFrame, features=LIVE_FEATURES, target: str = "close",
                   keys=("symbol", "trade_timestamp")) -> DataFrame:
    """Model inputs by name: ``features`` as an array, and the target column."""
    return bars.select(*keys, F.array(*[F.col(c) for c in features]).alias("features"),
                       F.col(target).alias("target"))


def scaler_stats(df: DataFrame, keys: list[str], columns=PRICE_COLUMNS) -> DataFrame:
    """Wide statistics per key: n and, per column, mean, population std, min and max.

    The std is exactly 0 when a column's values are all equal, where the
    floating-point deviation would be a tiny non-zero number.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std0"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    wide = df.groupBy(*keys).agg(*aggs)
    for c in columns:
        wide = wide.withColumn(
            f"{c}_std",
            F.when(F.col(f"{c}_min") == F.col(f"{c}_max"), F.lit(0.0)).otherwise(F.col(f"{c}_std0"))
        ).drop(f"{c}_std0")
    return wide


def scaler_fit(bars: DataFrame, keys=("symbol",), columns=PRICE_COLUMNS) -> DataFrame:
    """Long statistics: one row per key and column with n, mean, std, min, max."""
    keys = list(keys)
    wide = scaler_stats(bars, keys, columns)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(f"{c}_mean").alias("mean"),
                 F.col(f"{c}_std").alias("std"), F.col(f"{c}_min").alias("min"),
                 F.col(f"{c}_max").alias("max")) for c in columns]))
    return (wide.select(*keys, "n", rows.alias("s"))
            .select(*keys, "s.col", "n", "s.mean", "s.std", "s.min", "s.max"))


def standard_score(value: Column, column: str) -> Column:
    """``value`` scaled by the statistics of ``column`` in the same row; a std of 0 gives 0."""
    mean, std = F.col(f"{column}_mean"), F.col(f"{column}_std")
    return F.when(std == 0, F.lit(0.0)).otherwise((value - mean) / std)


def zscore_with(df: DataFrame, stats: DataFrame, keys: list[str], columns=PRICE_COLUMNS) -> DataFrame:
    """Scale each column by the wide statistics of its key; a std of 0 gives 0."""
    joined = df.join(stats.select(*keys, *[f"{c}_{s}" for c in columns for s in ("mean", "std")]), keys)
    for c in columns:
        joined = joined.withColumn(c, standard_score(F.col(c), c))
    return joined.drop(*[f"{c}_{s}" for c in columns for s in ("mean", "std")])


def zscore(df: DataFrame, keys=("symbol",), columns=PRICE_COLUMNS) -> DataFrame:
    """Z-score each column within its key's series, with the population deviation."""
    keys = list(keys)
    return zscore_with(df, scaler_stats(df, keys, columns), keys, columns)


def sequence_windows(scaled: DataFrame, width="1 hour", features=LIVE_FEATURES,
                     target: str = "close", n_steps: int = N_STEPS, horizon: int = 0,
                     keys=("symbol",), order: str = "trade_timestamp",
                     time_block_us: int | None = None) -> DataFrame:
    """Sliding windows of ``n_steps`` consecutive rows per key, with a target.

    Windows count rows, so they span time gaps. The window ending at row i
    holds the features of rows i-n+1 .. i, oldest first; its target is the
    ``target`` of row i + horizon (its own last row when horizon is 0).
    Output: keys, ``order`` of the last row, ``target_<order>`` when
    horizon > 0, ``x`` and ``y``.
    """
    keys = list(keys)
    if horizon < 0:
        raise ValueError("horizon must be >= 0")
    tb = time_block_us or duration_micros(width) * 4096
    pos = with_positions(scaled, keys, order, tb)
    win = sliding_rows(pos, keys, "pos", F.array(*[F.col(c) for c in features]), n_steps)
    if horizon == 0:
        return win.select(*keys, order, "pos", "x", F.col(target).alias("y"))
    ahead = pos.select(*keys, (F.col("pos") - horizon).alias("pos"),
                       F.col(order).alias(f"target_{order}"), F.col(target).alias("y"))
    return (win.select(*keys, order, "pos", "x").join(ahead, [*keys, "pos"])
            .select(*keys, order, f"target_{order}", "pos", "x", "y"))


def chrono_split(windows: DataFrame, ratio: float = 0.8, keys=("symbol",),
                 pos_col: str = "pos") -> DataFrame:
    """Label each key's first ceil(ratio * n) windows 'train', the rest 'test'.

    ``pos`` is the position of the window's last row, so window k of a key
    (0-based) has pos = k + n_steps - 1; counts come from a partial aggregate.
    """
    keys = list(keys)
    counts = windows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_p0"))
    n_train = F.ceil(F.col("_n") * F.lit(float(ratio)))
    return (windows.join(counts, keys)
            .withColumn("split", F.when(F.col(pos_col) - F.col("_p0") < n_train, "train").otherwise("test"))
            .drop("_n", "_p0"))


def union_batches(batches: DataFrame, batch_col: str = "file_name") -> DataFrame:
    """Stack batches in arrival order (ascending ``batch_col``), keeping every row.

    The batch number is a dense rank of the batch name, computed on the
    distinct names and joined back, so rows never meet in one task.
    """
    ranked = dense_rank_global(batches, batch_col, "batch_no")
    return (batches.join(ranked, batch_col)
            .select(F.col("batch_no").cast("int").alias("batch_no"), *batches.columns))
