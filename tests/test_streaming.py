import datetime as dt
import glob
import os
import random
import time

import avro_records as R
import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from tradelens.model import lstm as L
from tradelens.operators.bars import ohlc_bars
from tradelens.schemas import TRADE
from tradelens.session import local_path, run_dir
from tradelens.streaming import common as C
from tradelens.streaming import folders as FD
from tradelens.streaming import ingest as IG
from tradelens.streaming import live as LV
from tradelens.streaming import trades as TS

T0 = dt.datetime(2024, 5, 6, 14, 0, 0)


def trade(uuid, sym, secs, price, ingest_secs, seq, cond=None):
    return Row(uuid=uuid, price=price, symbol=sym, trade_timestamp=T0 + dt.timedelta(seconds=secs),
               volume=1.0, ingest_timestamp=T0 + dt.timedelta(seconds=ingest_secs), seq=seq, conditions=cond)


def drop_files(spark, folder, batches, schema=TRADE, fmt="parquet"):
    """Write each batch as one file into ``folder``, with increasing modification times."""
    os.makedirs(local_path(folder), exist_ok=True)
    now = time.time() - 1000
    for i, rows in enumerate(batches):
        tmp = run_dir(spark, "drop-tmp")
        spark.createDataFrame(rows, schema).coalesce(1).write.format(fmt).save(tmp)
        src = glob.glob(os.path.join(local_path(tmp), f"part-*.{fmt}"))[0]
        dst = os.path.join(local_path(folder), f"batch-{len(os.listdir(local_path(folder))):03d}.{fmt}")
        os.replace(src, dst)
        os.utime(dst, (now + i, now + i))


def test_dedup_stream_keeps_distinct_trades(spark):
    src, out = run_dir(spark, "s-src"), run_dir(spark, "s-out")
    a = trade("u1", "A", 0, 10.0, 5, 1)
    same_content = trade("u2", "A", 0, 10.0, 400, 2)
    drop_files(spark, src, [[a, a, trade("u3", "B", 1, 5.0, 5, 3)], [a, same_content],
                            [trade("u4", "A", -86_400, 9.0, 500, 4)]])
    stream = C.table_stream(spark, src, TRADE, max_files=1)
    TS.append_parquet(TS.dedup_stream(stream), out, run_dir(spark, "s-ck"))
    got = sorted(r.uuid for r in spark.read.parquet(out).collect())
    assert got == ["u1", "u2", "u3", "u4"]


def test_json_sink_resumes_without_repeats(spark):
    src, out, ck = run_dir(spark, "j-src"), run_dir(spark, "j-out"), run_dir(spark, "j-ck")
    rows = [trade(f"u{i}", "A", i, 1.0 + i, i, i, ["x", None] if i % 2 else None) for i in range(10)]
    drop_files(spark, src, [rows[:4], rows[4:7]])
    TS.json_sink(C.table_stream(spark, src, TRADE), out, ck, max_records=3)
    drop_files(spark, src, [rows[7:]])
    TS.json_sink(C.table_stream(spark, src, TRADE), out, ck, max_records=3)
    back = spark.read.schema(TRADE).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    assert sorted(back.collect()) == sorted(rows)
    assert back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 3


def test_stream_bars_take_late_trades(spark):
    src, out = run_dir(spark, "b-src"), run_dir(spark, "b-out")
    drop_files(spark, src, [[trade("u1", "A", 0.2, 10.0, 1, 1), trade("u2", "A", 0.7, 12.0, 1, 2)],
                            [trade("u3", "A", 5.0, 11.0, 6, 3)],
                            [trade("u4", "A", 0.1, 8.0, 9000, 4)]])
    TS.stream_bars(spark, C.table_stream(spark, src, TRADE, max_files=1), out, run_dir(spark, "b-ck"), "1 second",
                   trigger=None)
    got = {r.trade_timestamp: r for r in LV.read_bars(spark, out).collect()}
    assert (got[T0].open, got[T0].high, got[T0].low, got[T0].close) == (8.0, 12.0, 8.0, 12.0)
    assert got[T0 + dt.timedelta(seconds=5)].close == 11.0


def scores_by_hand(rows, stats, params):
    """Score of each bar with nine bars before it: bars, scaling and windows in plain Python."""
    bars = {}
    for r in sorted(rows, key=lambda r: (r.trade_timestamp, r.seq)):
        if r.price is not None:
            hour = r.trade_timestamp.replace(minute=0, second=0, microsecond=0)
            bars.setdefault((r.symbol, hour), []).append(r.price)
    scores = {}
    for s in stats:
        z = lambda value, name: (value - s[f"{name}_mean"]) / s[f"{name}_std"] if s[f"{name}_std"] else 0.0
        series = [(hour, z(min(p), "low"), z(max(p), "high"), z(p[0], "open"), z(p[-1], "close"))
                  for (symbol, hour), p in sorted(bars.items()) if symbol == s["symbol"]]
        for i in range(9, len(series)):
            x = np.array([[bar[1:4] for bar in series[i - 9:i + 1]]])
            scores[s["symbol"], series[i][0]] = (series[i][4], L.forward(params, x)[0])
    return scores


def test_live_scores_follow_late_trades(spark):
    rng, params = random.Random(3), L.init_params(1)
    batches, seq = [], 0
    for day in range(6):
        rows = []
        for _ in range(60):
            seq += 1
            hours = max(0, day * 8 + rng.randrange(8) - rng.choice([0, 0, 0, 1, 3, 12, 40]))
            rows.append(trade(f"u{seq}", rng.choice(["A", "A", "B", "C"]), hours * 3600 + rng.randrange(3600),
                              rng.choice([None, *range(9, 30)]) and float(rng.randrange(9, 30)), seq, seq))
        batches.append(rows + rows[:3])
    late = trade("late", "A", 60, 99.0, 9999, 9999)
    fitted = spark.createDataFrame(batches[0] + batches[1], TRADE).where("symbol <> 'C'")
    stats = LV.fit_stats(ohlc_bars(fitted, "1 hour"), T0 + dt.timedelta(days=9)).checkpoint()
    src, table, out, ck = (run_dir(spark, name) for name in ("v-src", "v-bars", "v-out", "v-ck"))

    def follow():
        LV.score_stream(spark, C.table_stream(spark, src, TRADE, max_files=1), stats, params, table, out, ck, newest=2)
        return {(r.symbol, r.trade_timestamp): (r.y_test, r.y_pred) for r in LV.read_scores(spark, out).collect()}

    landed = []
    for new in (batches[:3], batches[3:], [[late]]):  # the stream stops and resumes between them
        drop_files(spark, src, new)
        landed += [r for batch in new for r in batch]
        got, want = follow(), scores_by_hand(landed, [r.asDict() for r in stats.collect()], params)
        assert got.keys() == want.keys() and {k[0] for k in want} == {"A", "B"}
        assert all(np.allclose(got[k], want[k], rtol=1e-9) for k in want)
    batches_written = {r.batch_id for r in spark.read.parquet(out).select("batch_id").distinct().collect()}
    assert len(batches_written) >= 6  # scores exist after every micro-batch that completes a window


def test_ingest_lands_trades_and_quarantines_damage(spark):
    msgs = [
        [{"c": ["1", None], "p": 1.5, "s": "A", "t": 1714988033132, "v": 2.0}],
        [],
        [{"c": None, "p": 2.5, "s": "B", "t": -5, "v": 0.0}, {"c": [], "p": 3.0, "s": "A", "t": 7, "v": 1.0}],
    ]
    payloads = [R.encode_message(m, "trade") for m in msgs]
    # Made up for the test: a payload cut short, as a damaged log record would be.
    payloads.append(payloads[0][:-3])
    rows = [Row(log_offset=o * 2, log_time=T0, payload=bytearray(p)) for o, p in enumerate(payloads)]
    src = run_dir(spark, "log-src")
    drop_files(spark, src, [rows[:2], rows[2:]], schema=C.LOG_SCHEMA)
    out, bad = run_dir(spark, "land"), run_dir(spark, "quar")
    IG.ingest(spark, lambda: C.message_log_stream(spark, src, max_files=1), out, run_dir(spark, "ing-ck"), bad)
    landed = IG.read_landed(spark, out).collect()
    assert sorted((r.symbol, r.price) for r in landed) == [("A", 1.5), ("A", 3.0), ("B", 2.5)]
    assert len({r.uuid for r in landed}) == 3
    by_price = {r.price: r for r in landed}
    assert by_price[2.5].trade_timestamp == dt.datetime(1969, 12, 31, 23, 59, 59, 995000)
    assert [r.log_offset for r in spark.read.parquet(bad).collect()] == [6]


def test_retried_batch_replaces_its_rows(spark):
    out = run_dir(spark, "retry")
    df = spark.createDataFrame([("u1", T0), ("u2", T0)], "uuid string, ingest_timestamp timestamp")
    C.write_batch_partition(df, out, 0)
    C.write_batch_partition(df, out, 0)
    C.write_batch_partition(df.limit(1), out, 1)
    got = sorted((r.uuid, r.batch_id) for r in spark.read.parquet(out).collect())
    assert got == [("u1", 0), ("u1", 1), ("u2", 0)]


def test_chunks_are_processed_once(spark):
    folder = run_dir(spark, "chunks")
    os.makedirs(local_path(folder))
    cols = ["ingest_timestamp", "price", "symbol", "trade_timestamp", "uuid", "volume"]

    def write_chunk(name, n):
        with open(os.path.join(local_path(folder), name), "w") as fh:
            for i in range(n):
                fh.write(f"2024-05-06T14:00:0{i}.000000Z,{1.0 + i},A,2024-05-06T14:00:0{i}.5Z,{name}-{i},1.0\n")

    seen = []
    out = run_dir(spark, "chunk-out")

    def record(df, batch_id):
        C.write_batch_partition(df.groupBy("chunk").count(), out, batch_id)
        seen.append(batch_id)

    ck = run_dir(spark, "chunk-ck")
    write_chunk("2024-05-06.csv", 3)
    FD.process_chunks(spark, folder, record, ck, columns=cols)
    write_chunk("2024-05-07.csv", 2)
    old = os.path.getmtime(os.path.join(local_path(folder), "2024-05-06.csv")) - 30 * 86400
    os.utime(os.path.join(local_path(folder), "2024-05-07.csv"), (old, old))  # a late file counts all the same
    FD.process_chunks(spark, folder, record, ck, columns=cols)
    got = sorted((r.chunk, r["count"], r.batch_id) for r in spark.read.parquet(out).collect())
    assert got == [("2024-05-06.csv", 3, 0), ("2024-05-07.csv", 2, 1)]
    rows = FD.chunk_stream(spark, folder, columns=cols)
    assert rows.isStreaming


def test_json_sink_deals_a_backlog_to_tasks(spark):
    src, out = run_dir(spark, "one-file"), run_dir(spark, "dealt-json")
    rows = (spark.range(0, 900, 1, 1).selectExpr(
        "cast(id AS string) AS uuid", "1.5D AS price", "'A' AS symbol", "timestamp_seconds(id) AS trade_timestamp",
        "2D AS volume", "timestamp_seconds(id) AS ingest_timestamp", "id AS seq", "array('1', NULL) AS conditions"))
    rows.write.parquet(src)
    TS.json_sink(C.table_stream(spark, src, TRADE), out, run_dir(spark, "dealt-ck"), tasks=3)
    back = spark.read.schema(TRADE).json(out)
    files = back.groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).count().collect()
    assert sorted(r["count"] for r in files) == [300, 300, 300]
    assert sorted(r.seq for r in back.collect()) == list(range(900))
