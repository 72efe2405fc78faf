"""Boards for people who follow the market: traded volume by the hour, and the tickers of each watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import avro as A
from tradelens.functions.timefns import bucket_start, epoch_millis_to_timestamp, utc_date
from tradelens.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def volume_report(log: DataFrame) -> DataFrame:
    """Trades, volume and volume-weighted price per symbol and UTC hour.

    A message that was sent again has the same payload, byte for byte, and counts once, however
    late it comes. Equal trades in different messages all count. Payloads that don't decode add nothing.
    """
    messages = A.decode_column(log.select("payload").distinct(), "payload", [])
    trades = messages.where("decoded").select(F.explode("data").alias("t")).select(
        F.col("t.s").alias("symbol"), bucket_start(epoch_millis_to_timestamp(F.col("t.t")), HOUR_MICROS).alias("hour_start"),
        F.col("t.p").alias("price"), F.col("t.v").alias("volume"))
    return (trades.groupBy("symbol", "hour_start")
            .agg(F.count("*").alias("n_trades"), F.sum("volume").alias("total"),
                 F.sum(F.col("price") * F.col("volume")).alias("value"))
            .select("symbol", "hour_start", "n_trades", F.col("total").alias("volume"),
                    F.when(F.col("total") != 0, F.col("value") / F.col("total")).alias("vwap")))


def watchlist_board(watchlists: DataFrame, trades: DataFrame) -> DataFrame:
    """Each watchlist's tickers with their last price and its change since the trading day before.

    Entries are matched as they stand, without trimming or folding, and one that matches no trade keeps its
    row with nulls, which shows misspelt tickers. The last trade is the one that happened last, not the
    one that landed last.
    """
    entries = (watchlists.select("watchlist_id", F.explode(F.split("tickers", ",")).alias("ticker"))
               .where("ticker <> ''").distinct())
    closes = (trades.groupBy("symbol", utc_date(F.col("trade_timestamp")).alias("day"))
              .agg(F.max(F.struct("trade_timestamp", "seq", "price")).alias("close")))
    latest = Window.partitionBy("symbol").orderBy(F.desc("day"))
    of_day = lambda turn, field: F.max(F.when(F.col("turn") == turn, F.col(f"close.{field}")))
    last_two = (closes.withColumn("turn", F.row_number().over(latest)).where("turn <= 2").groupBy("symbol")
                .agg(of_day(1, "trade_timestamp").alias("last_time"), of_day(1, "price").alias("last_price"),
                     of_day(2, "price").alias("prev_close")))
    change = F.when(F.col("prev_close") != 0, F.col("last_price") / F.col("prev_close") - 1)
    return (entries.join(last_two, F.col("ticker") == F.col("symbol"), "left")
            .select("watchlist_id", "ticker", "last_time", "last_price", "prev_close", change.alias("change")))


def volume_report_job(spark, folder):
    return volume_report(read_table(spark, folder, "trade_log"))


def watchlist_board_job(spark, folder):
    return watchlist_board(read_table(spark, folder, "watchlists"), read_table(spark, folder, "trades"))


# The last trade of each symbol, and its last trade on an earlier UTC day, for each entry of a watchlist.
WATCHLIST_BOARD_SQL = """
WITH entries AS (
  SELECT DISTINCT watchlist_id, ticker FROM (SELECT watchlist_id, unnest(string_split(tickers, ',')) AS ticker FROM watchlists)
  WHERE ticker <> ''),
t AS (SELECT *, epoch_us(trade_timestamp) // 86400000000 AS day FROM trades),
newest AS (SELECT DISTINCT ON (symbol) * FROM t ORDER BY symbol, trade_timestamp DESC, seq DESC),
before AS (
  SELECT DISTINCT ON (t.symbol) t.symbol, t.price FROM t JOIN newest n ON t.symbol = n.symbol AND t.day < n.day
  ORDER BY t.symbol, t.trade_timestamp DESC, t.seq DESC)
SELECT watchlist_id, ticker, n.trade_timestamp AS last_time, n.price AS last_price, b.price AS prev_close,
       CASE WHEN b.price <> 0 THEN n.price / b.price - 1 END AS change
FROM entries LEFT JOIN newest n ON ticker = n.symbol LEFT JOIN before b ON ticker = b.symbol"""
