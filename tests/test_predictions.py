import datetime as dt
import math

import pytest

from oracle import assert_same
from tradelens.operators import predictions as P
from tradelens.plans import prediction_jobs as J
from tradelens.session import run_dir
from tradelens.sources import store as S
from tradelens.sources.tables import read_table

JOBS = [
    (J.prediction_metrics_job, J.PREDICTION_METRICS_SQL, False),
    (J.prediction_mean_job, J.PREDICTION_MEAN_SQL, False),
    (J.abs_error_job, J.ABS_ERROR_SQL, False),
    (J.prediction_range_job, J.PREDICTION_RANGE_SQL, False),
    (J.report_all_symbols_job, J.REPORT_ALL_SYMBOLS_SQL, False),
    (J.persistence_baseline_job, J.PERSISTENCE_BASELINE_SQL, False),
    (J.prediction_align_job, J.PREDICTION_ALIGN_SQL, False),
    (J.prediction_upsert_job, J.PREDICTION_UPSERT_SQL, False),
    (J.prediction_append_job, J.PREDICTION_APPEND_SQL, False),
    (J.history_close_job, J.HISTORY_CLOSE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered, tol=1e-9)


S_ = "doc_id string, symbol string, trade_timestamp timestamp, y_test double, y_pred double"
T0 = dt.datetime(2024, 5, 10, 12, 0, 0)


def test_metrics_small(spark):
    df = spark.createDataFrame([("a", "X", T0, 1.0, 2.0), ("b", "X", T0, 2.0, 4.0),
                                ("c", "X", T0, 3.0, float("nan")), ("d", "Y", T0, 0.0, 1.0)], S_)
    got = {r.symbol: r for r in P.error_metrics(df).collect()}
    assert got["X"].n == 2
    assert round(got["X"].rmse, 6) == 1.581139
    assert got["X"].mape == 1.0
    assert got["Y"].mape == pytest.approx(1 / 2.220446049250313e-16)


def test_means_then_error(spark):
    df = spark.createDataFrame([("a", "X", T0, 1.0, 0.0), ("b", "X", T0, 1.0, 2.0),
                                ("c", "X", T0 + dt.timedelta(seconds=1), 1.0, float("nan"))], S_)
    out = {r.trade_timestamp: r for r in P.report(df, "2024-05-10", "2024-05-11").collect()}
    assert (out[T0].y_test, out[T0].y_pred, out[T0].error) == (1.0, 1.0, 0.0)
    assert math.isnan(out[T0 + dt.timedelta(seconds=1)].y_pred)


def test_range_is_strict(spark):
    rows = [("a", "X", dt.datetime(2024, 5, 10), 1.0, 1.0), ("b", "X", dt.datetime(2024, 5, 11), 1.0, 1.0),
            ("c", "X", dt.datetime(2024, 5, 10, 0, 0, 1), 1.0, 1.0)]
    df = spark.createDataFrame(rows, S_)
    assert [r.doc_id for r in P.prediction_range(df, dt.date(2024, 5, 10), dt.date(2024, 5, 11)).collect()] == ["c"]


def test_quantiles_within_rank_bound(spark, sf001):
    preds = read_table(spark, sf001, "predictions")
    got = {r.symbol: r for r in J.error_quantiles_approx_job(spark, sf001).collect()}
    errs = {}
    for r in preds.collect():
        if not math.isnan(r.y_pred):
            errs.setdefault(r.symbol, []).append(abs(r.y_test - r.y_pred))
    for sym, e in errs.items():
        e.sort()
        n = len(e)
        assert got[sym].n == n
        for q, v in ((0.5, got[sym].p50), (0.9, got[sym].p90), (0.99, got[sym].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(e) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_store_scan_reads_one_partition(spark, sf001):
    store = run_dir(spark, "test-store")
    S.append_predictions(read_table(spark, sf001, "predictions"), store)
    df = S.scan_predictions(spark, store, "UHQLA")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "UHQLA" in plan
    assert df.count() == read_table(spark, sf001, "predictions").where("symbol = 'UHQLA'").count()
    assert S.scan_predictions(spark, store, "uhqla").count() == 0


def test_store_keeps_numeric_symbols_and_replaces_retried_batches(spark):
    store = run_dir(spark, "test-store")
    rows = spark.createDataFrame([("01", "007", T0, 1.0, 1.0), ("02", "7", T0, 2.0, 2.0)], S_)
    for _ in range(2):
        S.append_predictions(rows, store, batch="b1")
    S.append_predictions(rows.limit(1), store)
    assert sorted(r.symbol for r in S.read_predictions(spark, store).collect()) == ["007", "007", "7"]
    assert S.scan_predictions(spark, store, "7").count() == 1


def test_upsert_keeps_untouched_partitions(spark):
    table = run_dir(spark, "test-upsert")
    a = spark.createDataFrame([("01", "X", T0, 1.0, 1.0), ("02", "Y", T0, 2.0, 2.0)], S_)
    b = spark.createDataFrame([("03", "X", T0, 3.0, 3.0), ("00", "X", T0 + dt.timedelta(days=1), 4.0, 4.0)], S_)
    S.merge_predictions(spark, a, table)
    S.merge_predictions(spark, b, table)
    S.merge_predictions(spark, b, table)
    got = sorted((r.symbol, r.trade_timestamp, r.doc_id) for r in S.read_merged_predictions(spark, table).collect())
    assert got == [("X", T0, "03"), ("X", T0 + dt.timedelta(days=1), "00"), ("Y", T0, "02")]
