"""Analytics over stored predictions: errors, means, reports, upserts and baselines.

Predictions are z-scores. A symbol's bar may be stored many times, once per
run that rescored it, so reports average per (symbol, trade_timestamp)
before taking errors. NaN predictions come from diverged models and are
skipped where a mean or a metric would otherwise turn NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.timefns import midnight_utc
from tradelens.operators.series import with_positions

# Smallest positive double step above 1: the floor of the MAPE denominator.
MAPE_EPSILON = 2.220446049250313e-16


def _finite_pred(c: str = "y_pred") -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def nan_mean(c: str) -> Column:
    """Mean of the non-NaN values; NaN when every value is NaN."""
    return F.coalesce(F.avg(_finite_pred(c)), F.lit(float("nan")))


def error_metrics(df: DataFrame, keys=("symbol",), actual: str = "y_test", pred: str = "y_pred") -> DataFrame:
    """n, RMSE and MAPE (a fraction) per key, skipping rows whose prediction is NaN."""
    kept = df.where(~F.isnan(F.col(pred)))
    d = F.col(actual) - F.col(pred)
    return (kept.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(d * d)).alias("rmse"),
                 F.avg(F.abs(d) / F.greatest(F.abs(F.col(actual)), F.lit(MAPE_EPSILON))).alias("mape")))


def prediction_mean(df: DataFrame) -> DataFrame:
    """One row per (symbol, trade_timestamp): row count and the means of y_test and y_pred."""
    return (df.groupBy("symbol", "trade_timestamp")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("y_test").alias("y_test"),
                 nan_mean("y_pred").alias("y_pred")))


def abs_error(df: DataFrame) -> DataFrame:
    """|y_test - y_pred| per stored row; NaN when the prediction is NaN."""
    return df.select("doc_id", "symbol", "trade_timestamp",
                     F.abs(F.col("y_test") - F.col("y_pred")).alias("error"))


def prediction_range(df: DataFrame, start, end, time_col: str = "trade_timestamp") -> DataFrame:
    """Rows with start < time < end; dates mean midnight UTC, both bounds strict."""
    t = F.col(time_col)
    return df.where((t > midnight_utc(start)) & (t < midnight_utc(end)))


def report(df: DataFrame, start, end, keys=("symbol",)) -> DataFrame:
    """Per key and timestamp inside (start, end): mean actual, mean prediction, abs error of the means."""
    kept = prediction_range(df, start, end)
    return (kept.groupBy(*keys, "trade_timestamp")
            .agg(F.avg("y_test").alias("y_test"), nan_mean("y_pred").alias("y_pred"))
            .withColumn("error", F.abs(F.col("y_test") - F.col("y_pred"))))


def symbol_report(df: DataFrame, symbol: str, start, end) -> DataFrame:
    """The report of one symbol, in ascending time."""
    return (report(df.where(F.col("symbol") == F.lit(symbol)), start, end)
            .select("trade_timestamp", "y_test", "y_pred", "error")
            .orderBy("trade_timestamp"))


def latest_per_bar(df: DataFrame) -> DataFrame:
    """One row per (symbol, trade_timestamp): the stored row with the greatest doc_id."""
    best = F.max_by(F.struct("doc_id", "y_test", "y_pred"), F.col("doc_id"))
    return (df.groupBy("symbol", "trade_timestamp").agg(best.alias("r"))
            .select("symbol", "trade_timestamp", "r.doc_id", "r.y_test", "r.y_pred"))


def persistence_baseline(df: DataFrame) -> DataFrame:
    """Model RMSE against repeating the previous mean actual, per symbol.

    The previous row is found by position (a bounded-block numbering and an
    equi-join on position - 1), not by a lag over a whole symbol.
    """
    means = prediction_mean(df).drop("n")
    pos = with_positions(means, ["symbol"], "trade_timestamp", 4096 * 1_000_000)
    prev = pos.select("symbol", (F.col("pos") + 1).alias("pos"), F.col("y_test").alias("naive"))
    kept = pos.join(prev, ["symbol", "pos"]).where(~F.isnan("y_pred"))
    dm = F.col("y_test") - F.col("y_pred")
    dn = F.col("y_test") - F.col("naive")
    return (kept.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(dm * dm)).alias("rmse_model"),
                 F.sqrt(F.avg(dn * dn)).alias("rmse_naive")))


def error_quantiles(df: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of |y_test - y_pred| per symbol, NaN predictions skipped.

    A mergeable sketch per task (Greenwald-Khanna), so no symbol's errors are
    gathered in one place; rank error is at most n / accuracy.
    """
    kept = df.where(~F.isnan("y_pred"))
    e = F.abs(F.col("y_test") - F.col("y_pred"))
    q = F.percentile_approx(e, list(quantiles), accuracy)
    out = kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def align_with_bars(preds: DataFrame, bars: DataFrame) -> DataFrame:
    """Each prediction row with the close of the bar starting at its timestamp, or null."""
    b = bars.select("symbol", "trade_timestamp", "close")
    return (preds.join(b, ["symbol", "trade_timestamp"], "left")
            .select("doc_id", "symbol", "trade_timestamp", "y_test", "y_pred", "close"))


def to_price(preds: DataFrame, close_stats: DataFrame) -> DataFrame:
    """Turn z-score predictions into prices: y_pred * std + mean of the symbol's close."""
    s = close_stats.select("symbol", F.col("mean").alias("_m"), F.col("std").alias("_s"))
    return (preds.join(s, "symbol")
            .withColumn("close_pred", F.when(F.col("_s") == 0, F.col("_m"))
                        .otherwise(F.col("y_pred") * F.col("_s") + F.col("_m")))
            .drop("_m", "_s"))
