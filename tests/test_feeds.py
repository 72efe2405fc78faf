import json
import random

import avro_records as R
import pyarrow as pa
import pytest

from oracle import assert_same
from tradelens.functions import avro as A
from tradelens.functions import frames as FR
from tradelens.plans import feed_jobs as J
from tradelens.sources.tables import read_table

JOBS = [
    (J.valid_frames_job, J.VALID_FRAMES_SQL),
    (J.frame_rejects_job, J.FRAME_REJECTS_SQL),
    (J.ticker_subscription_job, J.TICKER_SUBSCRIPTION_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63


def _c_ok(e):
    c = e.get("c")
    return c is None or (isinstance(c, list) and all(i is None or isinstance(i, str) for i in c))


def py_reason(payload):
    """A plain-Python statement of the publishing rule, to check the Spark expressions."""
    try:
        m = json.loads(payload)
    except ValueError:
        return "not_json"
    if not isinstance(m, dict):
        return "not_json"
    if not isinstance(m.get("data"), list):
        return "no_data"
    if not isinstance(m.get("type"), str):
        return "no_type"
    for e in m["data"]:
        if not (isinstance(e, dict) and _num(e.get("p")) and _num(e.get("v")) and isinstance(e.get("s"), str)
                and _int(e.get("t")) and _c_ok(e)):
            return "bad_trade"
    return None


def py_parse(payload):
    try:
        m = json.loads(payload)
    except ValueError:
        return None, None, True
    if not isinstance(m, dict):
        return None, None, True
    t = m.get("type") if isinstance(m.get("type"), str) else None
    if not isinstance(m.get("data"), list):
        return t, None, False
    out = []
    for e in m["data"]:
        if not isinstance(e, dict):
            out.append(None)
            continue
        out.append((e.get("c") if _c_ok(e) else None,
                    float(e["p"]) if _num(e.get("p")) else None,
                    e.get("s") if isinstance(e.get("s"), str) else None,
                    e.get("t") if _int(e.get("t")) else None,
                    float(e["v"]) if _num(e.get("v")) else None))
    return t, out, False


# Made-up frames for the test: odd kinds, broken JSON, pings and unusual spacing.
EDGE_PAYLOADS = [
    '{"type":"ping"}', "not json", "[1,2]", '{"data":{},"type":"trade"}', '{"data":[],"type":"trade"}',
    '{"data":[],"type":7}', '{"data":[5],"type":"trade"}', '{"data":[{"p":"1.5","s":"A","t":1,"v":1}],"type":"trade"}',
    '{"data":[{"p":1,"s":"A","t":1.5,"v":1}],"type":"trade"}', '{"data":[{"p":1,"s":"A","t":1,"v":1,"c":[1]}],"type":"trade"}',
    '{"data":[{"p":1,"s":"A","t":1,"v":null}],"type":"trade"}', '{"data":[{"p":1,"s":"A","t":1}],"type":"trade"}',
    '  {"type" : "trade" , "data" : [ {"v":2,"t":-5,"s":"\\u00e9\\t","p":0.5,"c":["x",null]} ] }',
    '{"Data":[],"type":"trade"}', '{"data":[{"p":1,"s":"A","t":99999999999999999999,"v":1}],"type":"trade"}',
    '{"data":[{"p":true,"s":"A","t":1,"v":1}],"type":"trade"}', '{"data":[],"type":"trade"',
]


def test_edge_frames_against_python(spark):
    rows = [(i, p) for i, p in enumerate(EDGE_PAYLOADS)]
    df = spark.createDataFrame(rows, "frame_id long, payload string").selectExpr(
        "frame_id", "timestamp'2024-05-06 10:00:00' AS received_at", "payload")
    classified = {r.frame_id: r for r in FR.classify_frames(df).collect()}
    parsed = {r.frame_id: r for r in FR.parse_frames(df).collect()}
    for i, p in rows:
        assert classified[i].reason == py_reason(p), (p, classified[i].reason)
        t, data, corrupt = py_parse(p)
        got = parsed[i]
        assert (got.message_type, got.corrupt) == (t, corrupt), p
        if data is None:
            assert got.data is None, p
        else:
            assert [None if e is None else tuple(e) for e in got.data] == data, p


def test_frames_against_python(spark, odd):
    frames = read_table(spark, odd, "feed_frames")
    payloads = {r.frame_id: r.payload for r in frames.collect()}
    got = {r.frame_id: r.reason for r in FR.classify_frames(frames).collect()}
    assert got == {k: py_reason(v) for k, v in payloads.items()}


def encoded(data, msg_type="trade"):
    return A.encode_messages(pa.array([data], pa.list_(A.ARROW_TRADE)), pa.array([msg_type]))[0].as_py()


def decoded(*payloads):
    """(data, type) of each payload, None for a damaged one."""
    types, data, ok = A.decode_messages(pa.array(payloads, pa.binary()))
    return [(d, t) if good else None for t, d, good in zip(types.to_pylist(), data.to_pylist(), ok.to_pylist())]


def by_record(payload):
    try:
        return R.decode_message(payload)
    except R.AvroError:
        return None


def test_byte_vectors():
    assert encoded([]).hex() == "000a7472616465"
    one = [{"c": None, "p": 1.0, "s": "A", "t": 1, "v": 2.0}]
    assert encoded(one).hex() == "0202000000000000f03f0241020000000000000040000a7472616465"
    two = [{"c": ["1", None], "p": 1.0, "s": "A", "t": 64, "v": 2.0}]
    assert encoded(two).hex() == "0200040202310000000000000000f03f024180010000000000000040000a7472616465"
    cut, longer, bad = "0202000000000000f03f02", "000a747261646500", "02040000"
    assert decoded(*map(bytes.fromhex, ["000a7472616465", cut, longer, bad])) == [([], "trade"), None, None, None]
    assert decoded(None) == [None] and decoded() == []


def some_messages(rng, n):
    text = lambda: rng.choice(["", "A", "AAPL", "Ünï", "取引", "x" * 200])
    big = lambda: rng.choice([0, 1, -1, 63, -64, 64, 2 ** 31, 2 ** 63 - 1, -2 ** 63])
    trade = lambda: {"c": rng.choice([None, [], [text(), None], [text() for _ in range(70)]]), "p": rng.uniform(-9, 9),
                     "s": text(), "t": big(), "v": rng.choice([0.0, 1e300, -0.5])}
    return [([trade() for _ in range(rng.choice([0, 1, 2, 70]))], text()) for _ in range(n)]


def test_codec_agrees_with_record_by_record():
    rng = random.Random(5)
    messages = some_messages(rng, 300)
    payloads = [R.encode_message(*m) for m in messages]
    data, types = zip(*messages)
    columns = pa.array([None, *data], pa.list_(A.ARROW_TRADE)), pa.array(["", *types])
    assert A.encode_messages(*columns).to_pylist()[1:] == payloads
    assert A.encode_messages(*[c.slice(7, 50) for c in columns]).to_pylist() == payloads[6:56]
    assert decoded(*payloads) == messages
    # Made up for the test: payloads cut short, lengthened, or with changed bytes.
    damaged = [p[:rng.randrange(len(p))] for p in payloads] + [p + b"\0" for p in payloads]
    for p in payloads * 10:
        p = bytearray(p[:400])
        for _ in range(rng.randint(1, 3)):
            p[rng.randrange(len(p))] = rng.choice([0, 1, 2, 3, 0x7F, 0x80, 0xFF, rng.randrange(256)])
        damaged.append(bytes(p))
    damaged += [rng.randbytes(rng.randrange(30)) for _ in range(3000)]
    damaged += [b"\0" + b"\xff" * 9 + last for last in (b"\1", b"\2", b"\x7f", b"\x80\0")]
    want = [by_record(p) for p in damaged]
    assert repr(decoded(*damaged)) == repr(want) and 100 < sum(w is not None for w in want)
    sliced = A.decode_messages(pa.array(damaged, pa.binary()).slice(100, 900))[1].to_pylist()
    assert repr(sliced) == repr([w and w[0] for w in want[100:1000]])


def test_negative_block_counts_decode():
    # An array block may carry a negative count followed by its byte size.
    body = R.encode_message([{"c": None, "p": 1.0, "s": "A", "t": 1, "v": 2.0}], "trade")
    item = body[1:-7]
    alt = bytes([0x01]) + bytes([len(item) * 2]) + item + b"\x00" + body[-6:]
    assert decoded(alt) == decoded(body) != [None]


def test_log_round_trip(spark, sf001):
    log = read_table(spark, sf001, "trade_log")
    dec = J.decode_log(log)
    rows = dec.join(log, "log_offset").collect()
    bad = 0
    for r in rows:
        if r.decoded:
            data = [t.asDict(recursive=True) for t in r.data]
            assert R.encode_message(data, r.message_type) == bytes(r.payload)
        else:
            bad += 1
            assert r.data is None and r.message_type is None
    assert bad > 0 and bad < len(rows)
    assert J.explode_trades_job(spark, sf001).count() == sum(len(r.data) for r in rows if r.decoded)


def test_encode_trades_round_trip(spark, sf001):
    enc = J.avro_encode_job(spark, sf001).collect()
    trades = read_table(spark, sf001, "trades").dropDuplicates(["uuid"]).collect()
    by_group = {}
    for t in trades:
        by_group.setdefault(t.seq // 8, []).append(t)
    assert len(enc) == len(by_group)
    for r in enc:
        data, typ = R.decode_message(bytes(r.value))
        assert typ == "trade"
        exp = sorted(by_group[r.group_id], key=lambda t: t.seq)
        assert [d["p"] for d in data] == [t.price for t in exp]
        assert [d["s"] for d in data] == [t.symbol for t in exp]
        assert [d["c"] for d in data] == [t.conditions for t in exp]


def test_published_messages_decode_to_frames(spark, odd):
    frames = read_table(spark, odd, "feed_frames")
    acc = {r.frame_id: bytes(r.value) for r in J.feed_publish_job(spark, odd).collect()}
    payloads = {r.frame_id: r.payload for r in frames.collect()}
    assert set(acc) == {k for k, p in payloads.items() if py_reason(p) is None}
    for k, v in acc.items():
        m = json.loads(payloads[k])
        data, typ = R.decode_message(v)
        assert typ == m["type"] and len(data) == len(m["data"])
        for d, e in zip(data, m["data"]):
            assert d["p"] == float(e["p"]) and d["t"] == e["t"] and d["s"] == e["s"] and d["c"] == e.get("c")


def test_message_log_offsets(spark, odd):
    log = J.message_publish_job(spark, odd).collect()
    acc = {r.frame_id: r.received_at for r in J.valid_frames_job(spark, odd).collect()}
    assert sorted(r.log_offset for r in log) == list(range(len(acc)))
    order = [r.frame_id for r in sorted(log, key=lambda r: r.log_offset)]
    assert order == sorted(acc, key=lambda k: (acc[k], k))


def test_trade_ids_stable_and_unique(spark, sf001):
    a = {(r.log_offset, r.pos): r.trade_id for r in J.trade_id_job(spark, sf001).collect()}
    log = read_table(spark, sf001, "trade_log").repartition(5)
    b = {(r.log_offset, r.pos): r.trade_id
         for r in J.explode_messages(J.decode_log(log)).select(
             "log_offset", "pos", J.replay_safe_id("log_offset", "pos").alias("trade_id")).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_epoch_millis_exact(spark):
    from pyspark.sql import functions as F
    ms = [-1, 0, 1714988033132, -62135596800000, 253402300799999, -1999]
    df = spark.createDataFrame([(m,) for m in ms], "t long")
    got = [r.us for r in df.select(F.unix_micros(J.epoch_millis_to_timestamp(df.t)).alias("us")).collect()]
    assert got == [m * 1000 for m in ms]


def test_only_one_whole_json_value_counts(spark):
    # Made-up frames: one object, then an object with something behind it.
    good = '{"data":[{"c":null,"p":1.5,"s":"A","t":5,"v":1}],"type":"trade"}'
    cases = [(good, False), (good + " xyz", True), (good + good, True), (good + "  ", False), ("", True),
             (good + ',"x":1', True), (good + ",1", True), (good + '],["x"', True), (good + ',"x"],["x"', True),
             ('{"type":"ping","data":[],"type":"trade"}', False), ("[]", True), (None, True)]
    frames = spark.createDataFrame([(i, payload) for i, (payload, _) in enumerate(cases)],
                                   "frame_id long, payload string")
    got = {r.frame_id: (r.corrupt, r.message_type) for r in FR.parse_frames(frames).collect()}
    assert got == {i: (corrupt, None if corrupt else "trade") for i, (_, corrupt) in enumerate(cases)}
