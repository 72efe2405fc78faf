"""Scoring windows with the LSTM inside Spark tasks.

The weights (31,051 numbers, fixed by the model's shape) are broadcast once;
each task scores Arrow batches with a vectorized NumPy forward pass.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.timefns import duration_micros
from tradelens.model import lstm as L
from tradelens.operators import features as FT
from tradelens.operators.series import with_positions


def predict_column(spark: SparkSession, params: dict, x: Column, n_steps: int = 10,
                   n_features: int = 3) -> Column:
    """A column of predictions for windows ``x`` (array<array<double>>, oldest row first)."""
    bc = spark.sparkContext.broadcast({k: np.asarray(v) for k, v in params.items()})

    @F.pandas_udf("double")
    def predict(flat: pd.Series) -> pd.Series:
        if len(flat) == 0:
            return pd.Series([], dtype="float64")
        L.limit_blas_threads(1)
        arr = np.stack(flat.to_numpy()).astype(np.float64).reshape(len(flat), n_steps, n_features)
        return pd.Series(L.forward(bc.value, arr))

    return predict(F.flatten(x))


def score_windows(spark: SparkSession, windows: DataFrame, params: dict, keys=("symbol", "trade_timestamp"),
                  x: str = "x", y: str = "y") -> DataFrame:
    """keys, y_test (the window's target) and y_pred (the model output) of finished windows, where they lie."""
    return windows.select(*keys, F.col(y).alias("y_test"), predict_column(spark, params, F.col(x)).alias("y_pred"))


BLOCK_ROWS = 1024
TASK_ROWS = 8192  # the fewest rows worth a task
FULL_TASK_ROWS = 131_072  # some seconds of work


def scoring_tasks(n_rows: int, cores: int) -> int:
    """How many tasks score ``n_rows`` rows: a few for each core, and more only where those would take very long."""
    return max(1, min(math.ceil(n_rows / TASK_ROWS), 4 * cores), math.ceil(n_rows / FULL_TASK_ROWS))


def score_series(spark: SparkSession, scaled: DataFrame, params: dict, keys=("symbol",), order: str = "trade_timestamp",
                 features=FT.LIVE_FEATURES, target: str = "close", width="1 hour") -> DataFrame:
    """Score every window of ten consecutive rows of each key's series, cut where it is scored.

    Output: keys, ``order`` and ``pos`` of the window's last row, y_test (its ``target``) and y_pred.
    """
    placed = with_positions(scaled.dropna(subset=list(keys)), list(keys), order, duration_micros(width) * 4096)
    return _score_placed(spark, placed, scaled.count(), params, list(keys), order, features, target)


def score_bars(spark: SparkSession, bars: DataFrame, params: dict, keys=("symbol",), width="1 hour") -> DataFrame:
    """Scale each key's series of ``bars`` by its own statistics and score it as ``score_series`` does.

    Bars are counted and numbered before they are scaled, so they meet their statistics once, not for each of these
    steps. They are read several times: give materialized ones.
    """
    keys = list(keys)
    placed = with_positions(bars.dropna(subset=keys), keys, "trade_timestamp", duration_micros(width) * 4096)
    scaled = FT.zscore_with(placed, FT.scaler_stats(bars, keys), keys)
    return _score_placed(spark, scaled, bars.count(), params, keys, "trade_timestamp", FT.LIVE_FEATURES, "close")


def _score_placed(spark, placed: DataFrame, n_rows: int, params: dict, keys: list[str], order: str, features,
                  target: str) -> DataFrame:
    """Score series whose rows have their position ``pos``.

    Series travel in blocks of rows, each with the nine rows before it, so windows, ten times as large, are never
    shuffled and a long series is scored by many tasks. Their number follows the rows, since a window costs far more
    time than its bytes suggest to adaptive execution.
    """
    before = FT.N_STEPS - 1
    weights = spark.sparkContext.broadcast({k: np.asarray(v) for k, v in params.items()})
    block, last = F.floor(F.col("pos") / BLOCK_ROWS), F.pmod("pos", F.lit(BLOCK_ROWS)) >= BLOCK_ROWS - before
    rows = placed.select(*keys, order, "pos", F.col(target).cast("double").alias("y_test"), *features,
                         F.explode(F.when(last, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block"))
    kept = [*keys, order, "pos", "y_test"]

    def run(batches):
        L.limit_blas_threads(1)
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            held = table.slice(max(len(table) - before, 0))
            if len(table) <= before:
                continue
            ends = table.slice(before)
            whole = np.ones(len(ends), bool)  # rows are sorted, so the row nine before is of the same block or none is
            for column in (*keys, "_block"):
                same = pc.equal(ends[column], table[column].slice(0, len(ends)))
                whole &= same.to_numpy()
            x = np.stack([table[c].to_numpy() for c in features], axis=1)
            windows = np.lib.stride_tricks.sliding_window_view(x, before + 1, axis=0)[whole].transpose(0, 2, 1)
            if len(windows):
                scored = ends.select(kept).filter(pa.array(whole))
                yield from scored.append_column("y_pred", pa.array(L.forward(weights.value, windows))).to_batches()

    tasks = scoring_tasks(n_rows, spark.sparkContext.defaultParallelism)
    return (rows.repartition(tasks, *keys, "_block").sortWithinPartitions(*keys, "_block", "pos")
            .mapInArrow(run, T.StructType([*rows.select(kept).schema.fields, T.StructField("y_pred", T.DoubleType())])))
