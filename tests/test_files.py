import datetime as dt
import glob
import os
from collections import Counter

from tradelens.session import local_path, run_dir
from tradelens.sources import files as FS


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(text)


GOOD = ('{"uuid":"u1","price":1.5,"symbol":"A","trade_timestamp":"2024-05-06T14:00:00.123456+00:00",'
        '"volume":2.0,"ingest_timestamp":"2024-05-06T14:00:01.000001Z","seq":7,"conditions":["1",null]}')


def test_malformed_json_line_becomes_null_row(spark):
    d = local_path(run_dir(spark, "json-bad"))
    # Made up for the test: one line cut short, as a damaged landed file would hold.
    _write(d, "part-0.json", GOOD + "\n" + GOOD[:40] + "\n" + GOOD.replace("u1", "u2") + "\n")
    rows, bad = FS.read_trade_json(spark, d)
    got = rows.collect()
    assert len(got) == 3 and bad.get == {"lines": 3, "malformed": 1}
    assert sum(all(v is None for v in r) for r in got) == 1
    good = [r for r in got if r.uuid == "u1"][0]
    assert good.trade_timestamp == dt.datetime(2024, 5, 6, 14, 0, 0, 123456)
    assert good.conditions == ["1", None] and good.seq == 7


def test_daily_files_set_malformed_lines_aside(spark):
    d = local_path(run_dir(spark, "days"))
    # Made up for the test: lines cut short, doubled, or no object.
    bad = [GOOD[:-1], GOOD + GOOD, "[1]", "text"]
    _write(os.path.join(d, "ingest_date=2024-05-06"), "a.txt", "\n".join([GOOD, *bad, GOOD]) + "\n")
    _write(os.path.join(d, "ingest_date=2024-05-07"), "b.txt", GOOD.replace("u1", "u2") + "\n")
    out = run_dir(spark, "loaded")
    counts = {str(r.ingest_date): tuple(r)[1:] for r in FS.load_daily_trade_files(spark, d, out).collect()}
    assert counts == {"2024-05-06": (6, 2, 4), "2024-05-07": (1, 1, 0)}
    aside = spark.read.parquet(f"{out}/malformed=true").collect()
    assert sorted(r.line for r in aside) == sorted(bad) and all(r.file.endswith("a.txt") for r in aside)
    loaded = spark.read.parquet(f"{out}/malformed=false").collect()
    assert sorted(r.uuid for r in loaded) == ["u1", "u1", "u2"] and loaded[0].conditions == ["1", None]


def test_tree_scan_reads_json_at_any_depth_only(spark):
    d = local_path(run_dir(spark, "json-tree"))
    _write(d, "a.json", GOOD + "\n")
    _write(os.path.join(d, "x", "y", "z"), "b.json", GOOD.replace("u1", "u3") + "\n" + GOOD + "\n")
    _write(os.path.join(d, "x"), "notes.txt", GOOD.replace("u1", "nope") + "\n")
    rows, _ = FS.read_trade_json(spark, d, recursive=True)
    assert sorted(r.uuid for r in rows.collect()) == ["u1", "u1", "u3"]


def test_compaction_keeps_lines_byte_for_byte(spark):
    src = local_path(run_dir(spark, "small"))
    lines = [GOOD.replace("u1", f"u{i}").replace('"seq":7', f'"seq":{i}') for i in range(30)]
    lines[3] = lines[3].replace('"symbol":"A"', '"symbol":"\\u00e9\\t"')
    for i in range(10):
        _write(os.path.join(src, f"d{i % 3}", *(["e"] * (i % 2))), f"f{i}.json", "\n".join(lines[i * 3:i * 3 + 3]) + "\n")
    _write(src, "skip.csv", "not,json\n")
    out = run_dir(spark, "compacted")
    FS.compact_json_lines(spark, src, out, 2)
    files = glob.glob(os.path.join(local_path(out), "part-*"))
    assert 1 <= len(files) <= 2
    got = Counter(ln.rstrip("\n") for f in files for ln in open(f, encoding="utf-8"))
    assert got == Counter(lines)


def test_chunks_read_by_position_with_iso_offsets(spark):
    d = local_path(run_dir(spark, "chunks"))
    _write(d, "c1.csv", "2024-05-06T16:00:00.5+02:00,1.25,A,2024-05-06 14:00:00Z,u1,3.0\n"
                        "2024-05-06T14:00:00.000001Z,2.5,B.X,2024-05-06T14:00:00.123+00:00,u2,0.0\n")
    rows = {r.uuid: r for r in FS.read_trade_chunks(spark, d).collect()}
    assert rows["u1"].ingest_timestamp == dt.datetime(2024, 5, 6, 14, 0, 0, 500000)
    assert rows["u1"].trade_timestamp == dt.datetime(2024, 5, 6, 14, 0, 0)
    assert rows["u2"].trade_timestamp == dt.datetime(2024, 5, 6, 14, 0, 0, 123000)
    assert rows["u2"].symbol == "B.X" and rows["u1"].chunk == "c1.csv"


def test_daily_csv_keeps_every_line(spark):
    d = local_path(run_dir(spark, "daily"))
    _write(d, "t_daily.csv", "Date,Open,High,Low,Close\n06.03.2024,1,2,0.5,1.5\n2024-03-07,1,2,0.5,1.5\n"
                             "08.03.2024,,2,0.5,1.5\n08.03.2024,,2,0.5,1.5\n")
    rows = FS.read_daily_csv(spark, d).collect()
    assert len(rows) == 4 and {r.file_name for r in rows} == {"t_daily.csv"}
    assert sorted(str(r.trade_date) for r in rows) == ["2024-03-06", "2024-03-08", "2024-03-08", "None"]
    assert sum(r.open is None for r in rows) == 2
