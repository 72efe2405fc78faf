"""Bars and scores that follow the trade stream.

New trades are joined into a stored bar table by rewriting only the days
they touch. Scores come from the stream's own state, each symbol's newest bars,
and use statistics fitted once and stored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.timefns import bucket_start, duration_micros, utc_date
from tradelens.model.scoring import score_windows
from tradelens.operators import features as FT
from tradelens.operators.bars import BAR_COLUMNS, PART_COLUMNS, merge_parts, ohlc_bars, single_trade_parts
from tradelens.sources.store import merge_keyed
from tradelens.streaming.common import read_output, run, trigger_kwargs, write_batch_partition


def upsert_bars(spark: SparkSession, new_trades: DataFrame, all_trades: DataFrame, table: str, width="1 hour"):
    """Recompute every (symbol, bucket) a new trade falls in, from all trades, and upsert those bars.

    The table is partitioned by the UTC day of the bucket; only days holding
    a touched bucket are rewritten. Partitioning by symbol as well would
    multiply small files without saving work, since new trades touch every
    busy symbol's latest day anyway.
    """
    w = duration_micros(width)
    touched = new_trades.select("symbol", bucket_start(F.col("trade_timestamp"), w).alias("_b")).distinct()
    # The touched buckets' time range bounds the read of all trades, so the
    # scan skips row groups (or date partitions) outside it.
    lo, hi = touched.agg(F.min(F.unix_micros("_b")), F.max(F.unix_micros("_b"))).first()
    if lo is None:
        return
    ts = F.col("trade_timestamp")
    in_range = (ts >= F.timestamp_micros(F.lit(lo))) & (ts < F.timestamp_micros(F.lit(hi + w)))
    hit = all_trades.where(in_range).withColumn("_b", bucket_start(ts, w)) \
        .join(touched, ["symbol", "_b"], "left_semi").drop("_b")
    day = F.date_from_unix_date(F.floor(F.unix_micros("trade_timestamp") / F.lit(86_400_000_000)).cast("int"))
    bars = ohlc_bars(hit, width).withColumn("day", day).withColumn("_new", F.lit(True))
    merge_keyed(spark, bars, table, ["symbol", "trade_timestamp"], ["day"], _recomputed_wins)


def _recomputed_wins(df: DataFrame) -> DataFrame:
    """Among stored and recomputed rows of a bar, the recomputed one wins; stored rows are tagged false."""
    best = F.max_by(F.struct(*[c for c in df.columns if c not in ("symbol", "trade_timestamp")]), F.col("_new"))
    return (df.groupBy("symbol", "trade_timestamp").agg(best.alias("r"))
            .select("symbol", "trade_timestamp", "r.*").withColumn("_new", F.lit(False)))


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*BAR_COLUMNS)


def merge_bars(spark: SparkSession, parts: DataFrame, table: str) -> None:
    """Join parts of bars into the stored bar table; only days that they touch are read and rewritten."""
    merge_keyed(spark, parts.withColumn("day", utc_date(F.col("trade_timestamp"))), table,
                ["symbol", "trade_timestamp"], ["day"], lambda df: merge_parts(df, ["day"]))


def fit_stats(bars: DataFrame, fit_end) -> DataFrame:
    """Wide per-symbol statistics of bars starting before ``fit_end``."""
    return FT.scaler_stats(bars.where(F.col("trade_timestamp") < F.lit(fit_end)), ["symbol"])


# ---- scoring -------------------------------------------------------------

BEFORE = FT.N_STEPS - 1  # bars that a window holds before its last
PART_FIELDS = ", ".join(f"{c} {'long' if c.endswith(('_at', '_seq')) else 'double'}" for c in PART_COLUMNS)


def _join_parts(a: tuple | None, b: tuple) -> tuple:
    if a is None:
        return b
    return min(a[0], b[0]), max(a[1], b[1]), *min(a[2:5], b[2:5]), *max(a[5:], b[5:])


def _collapse(frames):
    """Join the parts of each Arrow batch, so that a busy symbol sends few rows to its state."""
    for frame in frames:
        groups = frame.sort_values(["open_at", "open_seq"]).groupby(["symbol", "start"], as_index=False)
        how = {"low": "min", "high": "max"} | {c: "last" if c.startswith("close") else "first" for c in PART_COLUMNS[2:]}
        yield groups.agg(how)


def _advance(newest: int):
    """The state function of ``changed_bars`` that holds the ``newest`` bars and the nine before them."""
    def advance(key, frames, state):
        held = {start: tuple(part) for start, *part in state.get[0]} if state.exists else {}
        oldest = min(held) if len(held) == newest + BEFORE else None  # None: no bar of the series has been dropped
        new = {}
        for frame in frames:
            for start, *part in frame[["start", *PART_COLUMNS]].itertuples(index=False, name=None):
                new[start] = _join_parts(new.get(start), tuple(part))
        rows = []
        for start, part in new.items():
            if oldest is not None and start < oldest:
                rows.append((key[0], start, *part, True, None))
            else:
                held[start] = _join_parts(held.get(start), part)
        series = sorted(held)
        state.update(([(start, *held[start]) for start in series[-newest - BEFORE:]],))
        last_change = -len(series) - BEFORE
        for i, start in enumerate(series):
            if start in new:
                last_change = i
            if i - last_change <= BEFORE:
                window = [[held[s][0], held[s][1], held[s][4]] for s in series[i - BEFORE:i + 1]] if i >= BEFORE else None
                late = window is None and oldest is not None and start in new
                rows.append((key[0], start, *held[start], late, window))
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=["symbol", "start", *PART_COLUMNS, "late", "x"])
                rows = []
        yield pd.DataFrame(rows, columns=["symbol", "start", *PART_COLUMNS, "late", "x"])
    return advance


def changed_bars(trade_stream: DataFrame, width="1 hour", newest: int = 24) -> DataFrame:
    """Each micro-batch's bars that changed or whose window did, with ``x``, the window's prices.

    The state of a symbol is its ``newest`` bars, which trades may still change, and the nine bars before
    them. A trade for an older bar gives a row with ``late`` set: the state can't tell which windows hold that bar.
    Trades without a price or a symbol are left out.
    """
    parts = single_trade_parts(trade_stream, width).select(
        "symbol", F.unix_micros("trade_timestamp").alias("start"), *PART_COLUMNS)
    fields = f"start long, {PART_FIELDS}"
    state = ", ".join(field.replace(" ", ":", 1) for field in fields.split(", "))
    return (parts.mapInPandas(_collapse, f"symbol string, {fields}").groupBy("symbol")
            .applyInPandasWithState(_advance(newest), f"symbol string, {fields}, late boolean, x array<array<double>>",
                                    f"bars array<struct<{state}>>", "update", "NoTimeout")
            .withColumn("trade_timestamp", F.timestamp_micros("start")))


def late_windows(bars: DataFrame, late: DataFrame, stats: DataFrame, width="1 hour") -> DataFrame:
    """Scaled windows, cut from stored ``bars``, that hold a bar of ``late`` (symbol, trade_timestamp)."""
    marked = (bars.join(late.select("symbol").distinct(), "symbol", "left_semi")
              .join(late.distinct().withColumn("late", F.lit(1.0)), ["symbol", "trade_timestamp"], "left"))
    windows = FT.sequence_windows(FT.zscore_with(marked, stats, ["symbol"]), width, [*FT.LIVE_FEATURES, "late"])
    return (windows.where(F.exists("x", lambda bar: bar[3].isNotNull()))
            .select("symbol", "trade_timestamp", F.transform("x", lambda bar: F.slice(bar, 1, 3)).alias("x"), "y"))


def score_stream(spark: SparkSession, trade_stream: DataFrame, stats: DataFrame, params: dict, table: str, out: str,
                 checkpoint: str, width="1 hour", newest: int = 24, trigger=None):
    """Score live trades: each micro-batch joins its bars into ``table``, then writes scores to ``out``.

    ``stats`` are stored statistics (``fit_stats``), so a window's inputs don't move as data arrives;
    symbols without them get no scores. Windows are cut from the stream's state. Those that a very late trade
    touches are cut from the bar table and scored again. ``read_scores`` gives the latest score of each
    bar. A batch that is retried replaces its own scores and changes no bar.
    """
    def score(df, batch_id):
        df = df.persist()
        if not df.isEmpty():
            merge_bars(spark, df.select("symbol", "trade_timestamp", *PART_COLUMNS), table)
            windows = df.where(F.col("x").isNotNull()).join(stats, "symbol").select(
                "symbol", "trade_timestamp",
                F.transform("x", lambda bar: F.array(*[FT.standard_score(bar[i], c)
                                                       for i, c in enumerate(FT.LIVE_FEATURES)])).alias("x"),
                FT.standard_score(F.col("close"), "close").alias("y"))
            late = df.where("late").select("symbol", "trade_timestamp")
            if not late.isEmpty():
                windows = windows.unionByName(late_windows(read_bars(spark, table), late, stats, width))
            write_batch_partition(score_windows(spark, windows, params), out, batch_id)
        df.unpersist()

    q = (changed_bars(trade_stream, width, newest).writeStream.outputMode("update").foreachBatch(score)
         .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """The latest score of each bar: symbol, trade_timestamp, y_test, y_pred."""
    rows = read_output(spark, out, "symbol string, trade_timestamp timestamp, y_test double, y_pred double, batch_id bigint")
    return (rows.groupBy("symbol", "trade_timestamp").agg(F.max_by(F.struct("y_test", "y_pred"), "batch_id").alias("_s"))
            .select("symbol", "trade_timestamp", "_s.*"))
