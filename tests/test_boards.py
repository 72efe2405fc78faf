import avro_records as R
import pytest

from oracle import assert_same
from tradelens.plans import board_jobs as BD
from tradelens.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_watchlist_board_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(BD.watchlist_board_job(spark, folder), folder, BD.WATCHLIST_BOARD_SQL, tol=1e-9) > 0


def test_volume_counts_resent_messages_once(spark, tiny):
    log = read_table(spark, tiny, "trade_log")
    want = {}
    for payload in {bytes(r.payload) for r in log.collect() if r.payload is not None}:
        try:
            data, _ = R.decode_message(payload)
        except R.AvroError:
            continue
        for t in data:
            row = want.setdefault((t["s"], t["t"] // 3_600_000), [0, 0.0, 0.0])
            row[0], row[1], row[2] = row[0] + 1, row[1] + t["v"], row[2] + t["p"] * t["v"]
    sent_again = log.unionByName(log.withColumn("log_offset", log.log_offset + 10 ** 9))
    rows = BD.volume_report(sent_again).selectExpr("*", "unix_seconds(hour_start) div 3600 AS hour").collect()
    assert {(r.symbol, r.hour) for r in rows} == want.keys()
    for r in rows:
        count, volume, value = want[r.symbol, r.hour]
        assert r.n_trades == count and r.volume == pytest.approx(volume)
        assert r.vwap == (pytest.approx(value / volume) if volume else None)
