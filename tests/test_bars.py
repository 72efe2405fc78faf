import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from oracle import assert_same
from tradelens.operators import bars as B
from tradelens.operators import features as FT
from tradelens.plans import bar_jobs as J
from tradelens.schemas import TRADE

JOBS = [
    (J.symbol_prices_job, J.SYMBOL_PRICES_SQL, False),
    (J.ohlc_bars_job, J.ONE_SECOND_BARS_SQL, False),
    (J.daily_bars_job, J.DAILY_BARS_SQL, False),
    (J.clock_profile_job, J.CLOCK_PROFILE_SQL, False),
    (J.late_trade_report_job, J.LATE_TRADE_REPORT_SQL, False),
    (J.series_time_order_job, J.SERIES_TIME_ORDER_SQL, True),
    (J.series_preview_job, J.SERIES_PREVIEW_SQL, False),
    (J.feature_select_job, J.FEATURE_SELECT_SQL, False),
    (J.scaler_fit_job, J.SCALER_FIT_SQL, False),
    (J.bar_zscore_job, J.BAR_ZSCORE_SQL, False),
    (J.sequence_windows_job, J.SEQUENCE_WINDOWS_SQL, False),
    (J.forecast_sequences_job, J.FORECAST_SEQUENCES_SQL, False),
    (J.chrono_split_job, J.CHRONO_SPLIT_SQL, False),
    (J.union_batches_job, J.UNION_BATCHES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), folder, sql, ordered=ordered, tol=1e-9)
    assert n > 0


def ts(s):
    return dt.datetime.fromisoformat(s)


def trades_df(spark, rows):
    full = []
    for i, (sym, t, p, seq) in enumerate(rows):
        full.append(Row(uuid=f"u{i}", price=p, symbol=sym, trade_timestamp=t, volume=1.0,
                        ingest_timestamp=t, seq=seq, conditions=None))
    return spark.createDataFrame(full, TRADE)


def test_open_close_follow_trade_time_then_seq(spark):
    base = "2024-05-06 10:00:00"
    rows = [("A", ts(base) + dt.timedelta(milliseconds=900), 12.0, 1),
            ("A", ts(base) + dt.timedelta(milliseconds=100), 10.0, 2),
            ("A", ts(base) + dt.timedelta(milliseconds=500), 15.0, 3),
            ("A", ts(base) + dt.timedelta(milliseconds=900), 11.0, 4)]
    out = B.ohlc_bars(trades_df(spark, rows), "1 second").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.open, r.high, r.low, r.close) == (10.0, 15.0, 10.0, 11.0)


def test_bucket_edges(spark):
    base = ts("2024-05-06 10:00:00")
    rows = [("A", base + dt.timedelta(milliseconds=999), 1.0, 1),
            ("A", base + dt.timedelta(seconds=1), 2.0, 2),
            ("A", base + dt.timedelta(seconds=3), 3.0, 3)]
    got = sorted(r.trade_timestamp for r in B.ohlc_bars(trades_df(spark, rows), "1S").collect())
    assert got == [base, base + dt.timedelta(seconds=1), base + dt.timedelta(seconds=3)]


def test_bars_ignore_repartitioning(spark, tiny):
    t = J.trades_table(spark, tiny)
    a = sorted(B.ohlc_bars(t, "1 hour").collect())
    b = sorted(B.ohlc_bars(t.repartition(7, "uuid"), "1 hour").collect())
    assert a == b


def test_zscore_small_cases(spark):
    s = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("trade_timestamp", T.TimestampType()),
                      T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()),
                      T.StructField("open", T.DoubleType()), T.StructField("close", T.DoubleType())])
    base = ts("2024-05-06 10:00:00")
    rows = [("A", base + dt.timedelta(hours=i), float(i + 1), 0.1, 0.1, 0.1) for i in range(3)]
    rows.append(("B", base, 5.0, 5.0, 5.0, 5.0))
    out = {(r.symbol, r.trade_timestamp): r for r in FT.zscore(spark.createDataFrame(rows, s)).collect()}
    lows = [round(out[("A", base + dt.timedelta(hours=i))].low, 6) for i in range(3)]
    assert lows == [-1.224745, 0.0, 1.224745]
    assert all(out[("A", base + dt.timedelta(hours=i))].high == 0.0 for i in range(3))
    assert out[("B", base)].close == 0.0


@pytest.mark.parametrize("n_bars,expected", [(9, 0), (10, 1), (25, 16)])
def test_window_counts(spark, n_bars, expected):
    s = "symbol string, trade_timestamp timestamp, low double, high double, open double, close double"
    base = ts("2024-05-06 10:00:00")
    gaps = [1 + i % 3 for i in range(n_bars)]  # uneven gaps: windows count rows, not hours
    rows = [("A", base + dt.timedelta(hours=sum(gaps[:i])), float(i), float(i), float(i), float(i))
            for i in range(n_bars)]
    df = spark.createDataFrame(rows, s)
    w = FT.sequence_windows(df, "1 hour")
    assert w.count() == expected
    if expected:
        first = w.orderBy("trade_timestamp").first()
        assert [r[0] for r in first.x] == [float(i) for i in range(10)]
        assert first.y == 9.0


def test_windows_cross_blocks(spark):
    """Windows stay whole when a series spans many position blocks."""
    from tradelens.operators.series import sliding_rows, with_positions
    from pyspark.sql import functions as F
    base = ts("2024-05-06 10:00:00")
    rows = [("A", base + dt.timedelta(seconds=i * 7), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "symbol string, trade_timestamp timestamp, v double")
    pos = with_positions(df, ["symbol"], "trade_timestamp", 60_000_000)
    assert sorted(r.pos for r in pos.collect()) == list(range(300))
    win = sliding_rows(pos, ["symbol"], "pos", F.col("v"), 10, block_rows=16).collect()
    assert len(win) == 291
    for r in win:
        assert r.x == [float(p) for p in range(r.pos - 9, r.pos + 1)]


@pytest.mark.parametrize("n,train", [(16, 13), (4, 4), (5, 4)])
def test_chrono_split_counts(spark, n, train):
    rows = [("A", i + 9) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, pos long")
    out = FT.chrono_split(df).groupBy("split").count().collect()
    got = {r.split: r["count"] for r in out}
    assert got.get("train", 0) == train and got.get("test", 0) == n - train


def test_positions_bound_groups_under_a_hot_symbol(spark):
    """One symbol holds most rows; every numbering and window group stays bounded."""
    from pyspark.sql import functions as F
    from tradelens.operators.series import sliding_rows, with_positions
    base = ts("2024-05-06 00:00:00")
    hot = [("HOT", base + dt.timedelta(seconds=i), float(i)) for i in range(3000)]
    cold = [("C", base + dt.timedelta(seconds=i * 100), float(i)) for i in range(20)]
    df = spark.createDataFrame(hot + cold, "symbol string, trade_timestamp timestamp, v double")
    block_us = 256 * 1_000_000
    blocks = df.groupBy("symbol", F.floor(F.unix_micros("trade_timestamp") / block_us)).count()
    assert blocks.agg(F.max("count")).first()[0] <= 256
    pos = with_positions(df, ["symbol"], "trade_timestamp", block_us)
    got = {(r.symbol, r.pos): r.v for r in pos.collect()}
    assert all(got[("HOT", i)] == float(i) for i in range(3000))
    win = sliding_rows(pos, ["symbol"], "pos", F.col("v"), 10, block_rows=128)
    rows = win.collect()
    assert len(rows) == (3000 - 9) + (20 - 9)
    assert all(r.x == [float(p) for p in range(r.pos - 9, r.pos + 1)] for r in rows)
