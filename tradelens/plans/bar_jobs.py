"""Bar and feature jobs over the stored tables: each takes (spark, folder).

These are the jobs a user runs against a folder holding the Parquet tables
(``trades``, ``daily_quotes`` ...). Parameters keep the library defaults
unless the job's purpose names another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import bars as B
from tradelens.operators import features as FT
from tradelens.sources.tables import landed_trades, read_table

HOURLY = "1 hour"
# The three symbols the live predictor follows by default.
DEFAULT_SYMBOLS = ["GOOGL", "AAPL", "MSFT"]


def trades_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trades")


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.ohlc_bars(trades_table(spark, folder), HOURLY)


def symbol_prices(trades: DataFrame, symbols=DEFAULT_SYMBOLS) -> DataFrame:
    """Time, sequence and price of each trade of the listed symbols, in one pass."""
    symbols = list(symbols)
    if not symbols:
        return trades.limit(0).select("symbol", "trade_timestamp", "seq", "price")
    t = trades.where(F.col("symbol").isin(symbols))
    return landed_trades(t.select("uuid", "ingest_timestamp", "symbol", "trade_timestamp", "seq", "price")) \
        .select("symbol", "trade_timestamp", "seq", "price")


def symbol_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of the busiest ticker, a class-share ticker and one absent ticker."""
    return symbol_prices(trades_table(spark, folder), ["T", "PHT", "T.U", "AAPL"])


def dedup_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trades with repeats of (uuid, ingest_timestamp) removed, all columns kept."""
    return landed_trades(trades_table(spark, folder))


def ohlc_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-second OHLC bars of every symbol."""
    return B.ohlc_bars(trades_table(spark, folder), "1 second")


def daily_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_bars(trades_table(spark, folder))


def clock_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.clock_profile(trades_table(spark, folder))


def late_trade_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.late_trade_report(trades_table(spark, folder), "10 minutes")


def series_time_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.series_time_order(hourly_bars(spark, folder), HOURLY)


def series_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return B.series_preview(hourly_bars(spark, folder), 5)


def feature_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return FT.feature_select(hourly_bars(spark, folder), FT.LIVE_FEATURES, "close")


def scaler_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    return FT.scaler_fit(hourly_bars(spark, folder))


def bar_zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    return FT.zscore(hourly_bars(spark, folder)).select(*B.BAR_COLUMNS)


def hourly_windows(spark: SparkSession, folder: str, horizon: int = 0) -> DataFrame:
    """Scaled 10-bar windows; the bars are materialized once, since scaling reads them twice."""
    scaled = FT.zscore(hourly_bars(spark, folder).checkpoint())
    return FT.sequence_windows(scaled, HOURLY, FT.LIVE_FEATURES, "close", FT.N_STEPS, horizon)


def sequence_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_windows(spark, folder).select("symbol", "trade_timestamp", "x", "y")


def forecast_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_windows(spark, folder, horizon=1).select(
        "symbol", "trade_timestamp", "target_trade_timestamp", "x", "y") \
        .withColumnRenamed("target_trade_timestamp", "target_timestamp")


def chrono_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return FT.chrono_split(hourly_windows(spark, folder), 0.8).select("symbol", "trade_timestamp", "split")


def union_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return FT.union_batches(read_table(spark, folder, "daily_quotes"), "file_name")


# DuckDB statements stating what the jobs above return, over views named
# after the tables. Trades that repeat (uuid, ingest_timestamp) are identical
# rows, so DISTINCT over the used columns removes exactly those repeats.

_HOURLY_BARS_CTE = """
hourly AS (
  SELECT symbol,
         to_timestamp((epoch_us(trade_timestamp) // 3600000000) * 3600) AS trade_timestamp,
         min(price) AS low, max(price) AS high,
         arg_min(price, (trade_timestamp, seq)) AS open,
         arg_max(price, (trade_timestamp, seq)) AS close
  FROM trades GROUP BY ALL)"""

_SCALED_CTE = _HOURLY_BARS_CTE + """,
stats AS (
  SELECT symbol,
         avg(low) AS ml, CASE WHEN min(low) = max(low) THEN 0 ELSE stddev_pop(low) END AS sl,
         avg(high) AS mh, CASE WHEN min(high) = max(high) THEN 0 ELSE stddev_pop(high) END AS sh,
         avg(open) AS mo, CASE WHEN min(open) = max(open) THEN 0 ELSE stddev_pop(open) END AS so,
         avg(close) AS mc, CASE WHEN min(close) = max(close) THEN 0 ELSE stddev_pop(close) END AS sc
  FROM hourly GROUP BY symbol),
scaled AS (
  SELECT h.symbol, h.trade_timestamp,
         CASE WHEN sl = 0 THEN 0 ELSE (low - ml) / sl END AS low,
         CASE WHEN sh = 0 THEN 0 ELSE (high - mh) / sh END AS high,
         CASE WHEN so = 0 THEN 0 ELSE (open - mo) / so END AS open,
         CASE WHEN sc = 0 THEN 0 ELSE (close - mc) / sc END AS close
  FROM hourly h JOIN stats s USING (symbol)),
windows AS (
  SELECT symbol, trade_timestamp, y, x,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS k
  FROM (SELECT symbol, trade_timestamp, close AS y,
               list([low, high, open]) OVER (PARTITION BY symbol ORDER BY trade_timestamp
                                             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS x
        FROM scaled)
  WHERE len(x) = 10)"""

DEDUP_BATCH_SQL = """
SELECT DISTINCT uuid, price, symbol, trade_timestamp, volume, ingest_timestamp, seq, conditions FROM trades"""

SYMBOL_PRICES_SQL = """
SELECT symbol, trade_timestamp, seq, price FROM (
  SELECT DISTINCT uuid, ingest_timestamp, symbol, trade_timestamp, seq, price
  FROM trades WHERE symbol IN ('T', 'PHT', 'T.U', 'AAPL'))"""

ONE_SECOND_BARS_SQL = """
SELECT symbol,
       to_timestamp(epoch_us(trade_timestamp) // 1000000) AS trade_timestamp,
       min(price) AS low, max(price) AS high,
       arg_min(price, (trade_timestamp, seq)) AS open,
       arg_max(price, (trade_timestamp, seq)) AS close
FROM trades GROUP BY ALL"""

DAILY_BARS_SQL = """
SELECT symbol,
       DATE '1970-01-01' + CAST(epoch_us(trade_timestamp) // 86400000000 AS INTEGER) AS trade_date,
       arg_min(price, (trade_timestamp, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_timestamp, seq)) AS close
FROM trades GROUP BY ALL"""

CLOCK_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT uuid, ingest_timestamp, symbol, trade_timestamp, price FROM trades)
SELECT symbol,
       CAST((epoch_us(trade_timestamp) // 3600000000) % 24 AS INTEGER) AS hour,
       CAST((epoch_us(trade_timestamp) // 60000000) % 60 AS INTEGER) AS minute,
       CAST((epoch_us(trade_timestamp) // 1000000) % 60 AS INTEGER) AS second,
       min(price) AS low, max(price) AS high, avg(price) AS mean
FROM t GROUP BY ALL"""

LATE_TRADE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT uuid, ingest_timestamp, symbol, trade_timestamp FROM trades),
l AS (SELECT symbol, to_timestamp((epoch_us(trade_timestamp) // 3600000000) * 3600) AS hour_start,
             epoch_us(ingest_timestamp) - epoch_us(trade_timestamp) AS lag FROM t)
SELECT symbol, hour_start, count(*) AS n_trades,
       count(*) FILTER (WHERE lag > 600000000) AS n_late,
       max(lag) FILTER (WHERE lag > 600000000) / 1e6 AS max_lag_seconds
FROM l GROUP BY ALL HAVING count(*) FILTER (WHERE lag > 600000000) > 0"""

HOURLY_BARS_SQL = "WITH" + _HOURLY_BARS_CTE + """
SELECT * FROM hourly"""

SERIES_TIME_ORDER_SQL = "WITH" + _HOURLY_BARS_CTE + """
SELECT symbol, trade_timestamp, close,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS pos
FROM hourly ORDER BY symbol, pos"""

SERIES_PREVIEW_SQL = "WITH" + _HOURLY_BARS_CTE + """
SELECT symbol, trade_timestamp, low, high, open, close FROM hourly
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp) <= 5"""

FEATURE_SELECT_SQL = "WITH" + _HOURLY_BARS_CTE + """
SELECT symbol, trade_timestamp, [low, high, open] AS features, close AS target FROM hourly"""

SCALER_FIT_SQL = "WITH" + _HOURLY_BARS_CTE + """,
long AS (UNPIVOT hourly ON low, high, open, close INTO NAME col VALUE x)
SELECT symbol, col, count(*) AS n, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std, min(x) AS min, max(x) AS max
FROM long GROUP BY ALL"""

BAR_ZSCORE_SQL = "WITH" + _SCALED_CTE.split(",\nwindows AS")[0] + """
SELECT symbol, trade_timestamp, low, high, open, close FROM scaled"""

SEQUENCE_WINDOWS_SQL = "WITH" + _SCALED_CTE + """
SELECT symbol, trade_timestamp, x, y FROM windows"""

FORECAST_SEQUENCES_SQL = "WITH" + _SCALED_CTE + """,
nxt AS (SELECT symbol, trade_timestamp,
               lead(trade_timestamp) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS target_timestamp,
               lead(close) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS y1
        FROM scaled)
SELECT w.symbol, w.trade_timestamp, n.target_timestamp, w.x, n.y1 AS y
FROM windows w JOIN nxt n USING (symbol, trade_timestamp) WHERE n.target_timestamp IS NOT NULL"""

CHRONO_SPLIT_SQL = "WITH" + _SCALED_CTE + """
SELECT symbol, trade_timestamp,
       CASE WHEN k <= ceil(0.8 * count(*) OVER (PARTITION BY symbol)) THEN 'train' ELSE 'test' END AS split
FROM windows"""

UNION_BATCHES_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY file_name) AS INTEGER) AS batch_no,
       file_name, symbol, trade_date, open, high, low, close
FROM daily_quotes"""
