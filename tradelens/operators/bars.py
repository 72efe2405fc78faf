"""OHLC bars and trade-time profiles.

Bars need no dedup pass: a repeated (uuid, ingest_timestamp) row is an exact
copy, so it cannot change a minimum, a maximum, or the price at the first or
last (trade_timestamp, seq). Skipping the dedup saves a full shuffle of the
trade table. Aggregates are partial on the map side, so a hot symbol is
collapsed to one buffer per bucket and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.timefns import (bucket_start, duration_micros, utc_clock,
                                         utc_date)
from tradelens.operators.series import with_positions
from tradelens.sources.tables import landed_trades

BAR_COLUMNS = ["symbol", "trade_timestamp", "low", "high", "open", "close"]


def ohlc_bars(trades: DataFrame, width="1 second", extra_keys=(),
              time_col: str = "trade_timestamp") -> DataFrame:
    """One bar per symbol and bucket holding a trade: low, high, open, close.

    Buckets are [start, start + width) aligned to 1970-01-01 UTC and carry
    their start. Open and close are the prices of the first and last trade by
    (trade_timestamp, seq). Empty buckets are absent. ``extra_keys`` (such as
    a chunk id) split the series further and lead the output columns.
    """
    w = duration_micros(width)
    order = F.struct(F.col(time_col), F.col("seq"))
    keys = [*extra_keys, "symbol"]
    return (trades
            .where(F.col("price").isNotNull())
            .select(*keys,
                    bucket_start(F.col(time_col), w).alias("trade_timestamp"),
                    "price", order.alias("_o"))
            .groupBy(*keys, "trade_timestamp")
            .agg(F.min("price").alias("low"),
                 F.max("price").alias("high"),
                 F.min_by("price", "_o").alias("open"),
                 F.max_by("price", "_o").alias("close")))


# What a part of a bar keeps: its extremes, and when its first and last trade happened.
PART_COLUMNS = ["low", "high", "open_at", "open_seq", "open", "close_at", "close_seq", "close"]


def single_trade_parts(trades: DataFrame, width="1 second") -> DataFrame:
    """Each trade with a price and a symbol as a part of its bar, for ``merge_parts`` to join."""
    at, seq, price = F.unix_micros("trade_timestamp"), F.coalesce("seq", F.lit(-2 ** 63)), F.col("price")
    values = dict(zip(PART_COLUMNS, [price, price, at, seq, price, at, seq, price]))
    return (trades.where(F.col("price").isNotNull() & F.col("symbol").isNotNull())
            .select("symbol", bucket_start(F.col("trade_timestamp"), duration_micros(width)).alias("trade_timestamp"),
                    *[value.alias(name) for name, value in values.items()]))


def merge_parts(parts: DataFrame, extra_keys=()) -> DataFrame:
    """One part per bar. Parts can be joined in any order, and again, with the same result."""
    first, last = F.struct("open_at", "open_seq", "open"), F.struct("close_at", "close_seq", "close")
    return (parts.groupBy("symbol", "trade_timestamp", *extra_keys)
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min(first).alias("_first"),
                 F.max(last).alias("_last"))
            .select("symbol", "trade_timestamp", *extra_keys, "low", "high", "_first.*", "_last.*"))


def daily_bars(trades: DataFrame) -> DataFrame:
    """One-day bars per symbol and UTC calendar day, keyed by a date."""
    bars = ohlc_bars(trades, "1 day")
    return bars.select("symbol", utc_date(F.col("trade_timestamp")).alias("trade_date"),
                       "open", "high", "low", "close")


def clock_profile(trades: DataFrame) -> DataFrame:
    """Low, high and mean price per symbol and UTC clock second, pooled over days."""
    t = landed_trades(trades.select("uuid", "ingest_timestamp", "symbol", "trade_timestamp", "price"))
    h, m, s = utc_clock(F.col("trade_timestamp"))
    return (t.where(F.col("price").isNotNull())
            .groupBy("symbol", h.alias("hour"), m.alias("minute"), s.alias("second"))
            .agg(F.min("price").alias("low"), F.max("price").alias("high"),
                 F.avg("price").alias("mean")))


def late_trade_report(trades: DataFrame, lateness="10 minutes") -> DataFrame:
    """Per symbol and UTC hour with a late trade: all trades, late ones, and the largest lag.

    A trade is late when it landed more than ``lateness`` after its trade time:
    an event-time watermark of that delay would have dropped it.
    """
    limit = duration_micros(lateness)
    t = landed_trades(trades.select("uuid", "ingest_timestamp", "symbol", "trade_timestamp"))
    lag = F.unix_micros("ingest_timestamp") - F.unix_micros("trade_timestamp")
    late = lag > F.lit(limit)
    return (t.groupBy("symbol", bucket_start(F.col("trade_timestamp"), 3_600_000_000).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.max(F.when(late, lag)).alias("_max_lag"))
            .where(F.col("n_late") > 0)
            .select("symbol", "hour_start", "n_trades", "n_late",
                    (F.col("_max_lag") / F.lit(1_000_000.0)).alias("max_lag_seconds")))


def series_positions(bars: DataFrame, width="1 hour") -> DataFrame:
    """Bars with ``pos``, the 0-based position of each bar in its symbol's series."""
    return with_positions(bars, ["symbol"], "trade_timestamp", duration_micros(width) * 4096)


def series_time_order(bars: DataFrame, width="1 hour") -> DataFrame:
    """Each symbol's bars in ascending time with their 1-based position; sorted for serving."""
    return (series_positions(bars.select("symbol", "trade_timestamp", "close"), width)
            .select("symbol", "trade_timestamp", "close", (F.col("pos") + 1).alias("pos"))
            .orderBy("symbol", "pos"))


def series_preview(bars: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` bars of every symbol's series.

    Spark plans a row_number filter as a window group limit, so each map task
    keeps only the k earliest bars of a key before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy("trade_timestamp")
    return (bars.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k).drop("_rn")
            .select(*BAR_COLUMNS))
