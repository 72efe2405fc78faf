"""Prediction-store jobs over the stored tables: each takes (spark, folder)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import bars as B
from tradelens.operators import daily as D
from tradelens.operators import predictions as P
from tradelens.session import run_dir
from tradelens.sources import store as S
from tradelens.sources.tables import read_table

# Report window and symbols used by the registered jobs.
REPORT_START = _dt.date(2024, 5, 7)
REPORT_END = _dt.date(2024, 5, 30)
REPORT_SYMBOL = "T"
HISTORY_SYMBOL = "TEYXD"


def predictions_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def prediction_metrics_job(spark, folder):
    return P.error_metrics(predictions_table(spark, folder))


def prediction_mean_job(spark, folder):
    return P.prediction_mean(predictions_table(spark, folder))


def abs_error_job(spark, folder):
    return P.abs_error(predictions_table(spark, folder))


def prediction_range_job(spark, folder):
    return P.prediction_range(predictions_table(spark, folder), REPORT_START, REPORT_END)


def report_all_symbols_job(spark, folder):
    return P.report(predictions_table(spark, folder), REPORT_START, REPORT_END) \
        .select("symbol", "trade_timestamp", "y_test", "y_pred", "error")


def persistence_baseline_job(spark, folder):
    return P.persistence_baseline(predictions_table(spark, folder))


def error_quantiles_approx_job(spark, folder):
    return P.error_quantiles(predictions_table(spark, folder))


def prediction_align_job(spark, folder):
    bars = B.ohlc_bars(read_table(spark, folder, "trades"), "1 second")
    return P.align_with_bars(predictions_table(spark, folder), bars)


def prediction_upsert_job(spark, folder):
    """Merge all stored predictions into a keyed table twice; the second merge changes nothing."""
    table = run_dir(spark, "prediction-table")
    preds = predictions_table(spark, folder)
    S.merge_predictions(spark, preds, table)
    S.merge_predictions(spark, preds, table)
    return S.read_merged_predictions(spark, table)


def prediction_append_job(spark, folder):
    """Append the predictions to a store partitioned by symbol, twice, and read the store back."""
    store = run_dir(spark, "prediction-store")
    preds = predictions_table(spark, folder)
    S.append_predictions(preds, store)
    S.append_predictions(preds, store)
    return S.read_predictions(spark, store)


def history_close_job(spark, folder):
    return D.history_close(read_table(spark, folder, "daily_quotes"), HISTORY_SYMBOL, "2010-01-01")


_MEAN = "coalesce(avg(y_pred) FILTER (WHERE NOT isnan(y_pred)), 'NaN'::DOUBLE)"

PREDICTION_METRICS_SQL = """
SELECT symbol, count(*) AS n, sqrt(avg((y_test - y_pred) ^ 2)) AS rmse,
       avg(abs(y_test - y_pred) / greatest(abs(y_test), 2.220446049250313e-16)) AS mape
FROM predictions WHERE NOT isnan(y_pred) GROUP BY symbol"""

PREDICTION_MEAN_SQL = f"""
SELECT symbol, trade_timestamp, count(*) AS n, avg(y_test) AS y_test, {_MEAN} AS y_pred
FROM predictions GROUP BY ALL"""

ABS_ERROR_SQL = """
SELECT doc_id, symbol, trade_timestamp, abs(y_test - y_pred) AS error FROM predictions"""

_IN_RANGE = (f"trade_timestamp > TIMESTAMPTZ '{REPORT_START} 00:00:00+00' "
             f"AND trade_timestamp < TIMESTAMPTZ '{REPORT_END} 00:00:00+00'")

PREDICTION_RANGE_SQL = f"""
SELECT * FROM predictions WHERE {_IN_RANGE}"""

REPORT_ALL_SYMBOLS_SQL = f"""
SELECT symbol, trade_timestamp, avg(y_test) AS y_test, {_MEAN} AS y_pred,
       abs(avg(y_test) - {_MEAN}) AS error
FROM predictions WHERE {_IN_RANGE}
GROUP BY ALL"""

PERSISTENCE_BASELINE_SQL = f"""
WITH m AS (SELECT symbol, trade_timestamp, avg(y_test) AS y_test, {_MEAN} AS y_pred
           FROM predictions GROUP BY ALL),
l AS (SELECT *, lag(y_test) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS naive FROM m)
SELECT symbol, count(*) AS n, sqrt(avg((y_test - y_pred) ^ 2)) AS rmse_model,
       sqrt(avg((y_test - naive) ^ 2)) AS rmse_naive
FROM l WHERE naive IS NOT NULL AND NOT isnan(y_pred) GROUP BY symbol"""

PREDICTION_ALIGN_SQL = """
WITH bars AS (
  SELECT symbol, to_timestamp(epoch_us(trade_timestamp) // 1000000) AS trade_timestamp,
         arg_max(price, (trade_timestamp, seq)) AS close
  FROM trades GROUP BY ALL)
SELECT p.doc_id, p.symbol, p.trade_timestamp, p.y_test, p.y_pred, b.close
FROM predictions p LEFT JOIN bars b USING (symbol, trade_timestamp)"""

PREDICTION_UPSERT_SQL = """
SELECT symbol, trade_timestamp, arg_max(doc_id, doc_id) AS doc_id,
       arg_max(y_test, doc_id) AS y_test, arg_max(y_pred, doc_id) AS y_pred
FROM predictions GROUP BY ALL"""

PREDICTION_APPEND_SQL = """
SELECT doc_id, symbol, trade_timestamp, y_test, y_pred FROM predictions
UNION ALL
SELECT doc_id, symbol, trade_timestamp, y_test, y_pred FROM predictions"""

HISTORY_CLOSE_SQL = """
SELECT d AS trade_date, arg_min(close, file_name) AS close
FROM (SELECT try_strptime(trade_date, '%d.%m.%Y')::DATE AS d, close, file_name
      FROM daily_quotes WHERE symbol = 'TEYXD')
WHERE d IS NOT NULL AND close IS NOT NULL AND d >= DATE '2010-01-01' AND d < current_date
GROUP BY d ORDER BY d"""


def prediction_report(spark: SparkSession, store: str, symbol: str, start, end) -> DataFrame:
    """The report of one symbol from a store partitioned by symbol; only that partition is read."""
    return P.symbol_report(S.read_predictions(spark, store), symbol, start, end)
