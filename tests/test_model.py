import datetime as dt
import math

import numpy as np
import pytest
from tradelens.model import lstm as L
from tradelens.model import store as MS
from tradelens.model import training as TR
from tradelens.model.scoring import score_bars, score_series, score_windows, scoring_tasks
from tradelens.operators import features as FT
from tradelens.session import run_dir
from tradelens.sources.tables import read_table


def test_latest_usable_skips_diverged(spark, sf001):
    store = read_table(spark, sf001, "model_store")
    audit = {r.version: r for r in MS.audit(store).collect()}
    assert audit[4].finite is False and audit[4].usable is False
    assert MS.latest_usable_version(store) == 3


def _step(x, h, c, W, U, b, u):
    z = x @ W + h @ U + b
    s = lambda v: 1.0 / (1.0 + math.exp(-v))
    i = [s(v) for v in z[:u]]
    f = [s(v) for v in z[u:2 * u]]
    g = [max(v, 0.0) for v in z[2 * u:3 * u]]
    o = [s(v) for v in z[3 * u:]]
    c = np.array([f[k] * c[k] + i[k] * g[k] for k in range(u)])
    h = np.array([o[k] * max(c[k], 0.0) for k in range(u)])
    return h, c


def test_forward_matches_hand_loop():
    p = L.init_params(3, units=4)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2, 10, 3))
    got = L.forward(p, x)
    for n in range(2):
        h1, c1 = np.zeros(4), np.zeros(4)
        seq = []
        for t in range(10):
            h1, c1 = _step(x[n, t], h1, c1, p["lstm_1/kernel"], p["lstm_1/recurrent_kernel"], p["lstm_1/bias"], 4)
            seq.append(h1)
        h2, c2 = np.zeros(4), np.zeros(4)
        for t in range(10):
            h2, c2 = _step(seq[t], h2, c2, p["lstm_2/kernel"], p["lstm_2/recurrent_kernel"], p["lstm_2/bias"], 4)
        want = float(h2 @ p["dense/kernel"][:, 0] + p["dense/bias"][0])
        assert got[n] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_gradient_check():
    p = L.init_params(1, units=5)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(3, 10, 3)), rng.normal(size=3)
    _, g = L.loss_and_grads(p, x, y)
    for k in p:
        for _ in range(4):
            idx = tuple(int(rng.integers(0, s)) for s in p[k].shape)
            q = {a: b.copy() for a, b in p.items()}
            q[k][idx] += 1e-6
            lp = np.mean((L.forward(q, x) - y) ** 2)
            q[k][idx] -= 2e-6
            lm = np.mean((L.forward(q, x) - y) ** 2)
            num = (lp - lm) / 2e-6
            assert abs(num - g[k][idx]) <= 1e-4 * (abs(num) + abs(g[k][idx])) + 1e-9


def test_init_layout():
    p = L.init_params(0)
    assert {k: v.shape for k, v in p.items()} == L.shapes()
    assert sum(v.size for v in p.values()) == 31051
    assert np.all(p["lstm_1/bias"][50:100] == 1.0) and np.all(p["lstm_1/bias"][:50] == 0.0)
    r = p["lstm_1/recurrent_kernel"]
    assert np.allclose(r @ r.T, np.eye(50), atol=1e-10)


def _windows(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, [[float(v) for v in r] for r in rng.normal(size=(10, 3))], float(rng.normal())) for i in range(n)]
    return spark.createDataFrame(rows, "k long, x array<array<double>>, y double")


def test_one_shard_equals_sequential(spark):
    win = _windows(spark, 24)
    p0 = L.init_params(2, units=6)
    shards = TR.prepare_shards(win, ["k"], max_shard_rows=1000)
    got, losses = TR.train(spark, shards, {k: v.copy() for k, v in p0.items()}, epochs=3, sync_every=2)
    rows = sorted(win.collect(), key=lambda r: r.k)
    x = np.array([r.x for r in rows])
    y = np.array([r.y for r in rows])
    p = {k: v.copy() for k, v in p0.items()}
    opt = L.Adam(p)
    want = [L.train_epoch(p, opt, x, y, 4) / len(y) for _ in range(3)]
    assert losses == pytest.approx(want, rel=1e-9)
    for k in p:
        assert np.allclose(got[k], p[k], rtol=1e-9, atol=1e-12)


def test_sharded_training_reduces_loss(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(96):
        x = rng.normal(size=(10, 3))
        rows.append((i, [[float(v) for v in r] for r in x], float(x[-1, 0] * 0.5)))
    win = spark.createDataFrame(rows, "k long, x array<array<double>>, y double")
    shards = TR.prepare_shards(win, ["k"], max_shard_rows=32)
    params, losses = TR.train(spark, shards, L.init_params(0, units=8), epochs=12, sync_every=3)
    assert all(math.isfinite(v) for v in losses) and losses[-1] < losses[0]
    assert L.all_finite(params)


def test_scoring_matches_numpy(spark):
    win = _windows(spark, 50, seed=4)
    p = L.init_params(7)
    got = {r.k: r.y_pred for r in score_windows(spark, win, p, keys=("k",)).collect()}
    rows = sorted(win.collect(), key=lambda r: r.k)
    want = L.forward(p, np.array([r.x for r in rows]))
    assert [got[r.k] for r in rows] == pytest.approx(list(want), rel=1e-12)


def test_series_scores_match_numpy(spark):
    rng, p = np.random.default_rng(2), L.init_params(5)
    series = {"A": rng.normal(size=(2500, 4)), "B": rng.normal(size=(10, 4)), "C": rng.normal(size=(9, 4))}
    rows = [(s, dt.datetime(2024, 5, 6) + dt.timedelta(hours=3 * i), *map(float, v))
            for s, values in series.items() for i, v in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, trade_timestamp timestamp, low double, high double, "
                                       "open double, close double").repartition(3, "close")
    got = {(r.symbol, r.pos): (r.y_test, r.y_pred) for r in score_series(spark, bars, p).collect()}
    want = {}
    for s, values in series.items():
        for i in range(9, len(values)):
            want[s, i] = values[i, 3], L.forward(p, values[None, i - 9:i + 1, :3])[0]
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-9) for k in want)
    assert score_series(spark, bars.limit(0), p).count() == 0


def test_bars_are_scored_as_their_scaled_series(spark, monkeypatch):
    rng, p = np.random.default_rng(4), L.init_params(6)
    rows = [(s, dt.datetime(2024, 5, 6) + dt.timedelta(hours=i), *map(float, rng.normal(50, 5, 4)))
            for s, n in (("A", 1100), ("B", 12), ("C", 9), (None, 11)) for i in range(n)]
    bars = spark.createDataFrame(rows, "symbol string, trade_timestamp timestamp, low double, high double, "
                                       "open double, close double").repartition(3, "close").checkpoint()
    scaled = FT.zscore(bars)
    want = {(r.symbol, r.pos): r[1:] for r in score_series(spark, scaled, p).collect()}
    joins = []
    monkeypatch.setattr(FT, "zscore_with", lambda *a, f=FT.zscore_with: joins.append(a[0]) or f(*a))
    got = {(r.symbol, r.pos): r[1:] for r in score_bars(spark, bars, p).collect()}
    assert len(joins) == 1 and "pos" in joins[0].columns  # numbered first, so the statistics are joined once
    assert got.keys() == want.keys() and len(got) == 1091 + 3
    assert all(got[k][:2] == want[k][:2] and np.allclose(got[k][2:], want[k][2:], rtol=1e-9) for k in want)


def test_more_rows_make_longer_scoring_tasks():
    assert [scoring_tasks(n, 8) for n in (0, 1, 9000, 2_000_000, 100_000_000)] == [1, 1, 2, 32, 763]


def test_save_refuses_non_finite(spark):
    path = run_dir(spark, "test-model-store")
    p = L.init_params(0)
    assert MS.save_version(spark, path, 1, p)
    bad = {k: v.copy() for k, v in p.items()}
    bad["dense/bias"][0] = float("nan")
    assert not MS.save_version(spark, path, 2, bad)
    store = spark.read.parquet(path)
    assert MS.latest_usable_version(store) == 1
    v, q = MS.load_params(store)
    assert all(np.array_equal(q[k], p[k]) for k in p)


def test_side_by_side_training_equals_training_alone():
    rng = np.random.default_rng(8)
    starts = [L.init_params(seed, units=5) for seed in range(3)]
    x, y = rng.normal(size=(3, 10, 10, 3)), rng.normal(size=(3, 10))  # the last batch of four is short
    for clip in (None, 0.5):
        w = np.stack([L.pack(p) for p in starts])
        totals = L.train_side_by_side(w, np.zeros_like(w), np.zeros_like(w), 0, x, y, 5, epochs=3, clip_norm=clip)
        for k, start in enumerate(starts):
            p, shapes = dict(start), {name: a.shape for name, a in start.items()}
            opt = L.Adam(p, clip_norm=clip)
            assert totals[k] == pytest.approx([L.train_epoch(p, opt, x[k], y[k], 4) for _ in range(3)], rel=1e-9)
            got = L.unpack(w[k], shapes)
            assert all(np.allclose(got[name], p[name], rtol=1e-9, atol=1e-12) for name in p)


def test_moments_of_unused_weights_do_not_linger_as_subnormal_numbers():
    w = np.repeat(L.pack(L.init_params(0, 3, 5))[None], 2, axis=0).astype(np.float32)
    m, v = np.full_like(w, 1e-30), np.zeros_like(w)
    L.train_side_by_side(w, m, v, 0, np.zeros((2, 40, 10, 3), np.float32), np.ones((2, 40), np.float32), 5, epochs=25)
    assert not np.any((m != 0) & (np.abs(m) < np.finfo(np.float32).tiny))
