"""Watched folders: daily CSV drops, snapshot chunks scored once, and per-chunk scoring.

A file stream with a checkpoint is the record of what was processed: a file
is handed to a micro-batch once, and the batch's output is committed with
the checkpoint, so a restart takes only new files. Inputs are kept unless
``clean_source`` asks to delete or archive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.model.scoring import score_bars, score_windows
from tradelens.operators import daily as D
from tradelens.operators import features as FT
from tradelens.operators.bars import ohlc_bars
from tradelens.schemas import DAILY_CSV, SNAPSHOT
from tradelens.sources.files import typed_chunk_rows
from tradelens.sources.tables import landed_trades
from tradelens.streaming.common import ANY_AGE, read_output, run, trigger_kwargs, write_batch_partition


def _clean(reader, clean_source: str | None, archive_dir: str | None):
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_dir:
            reader = reader.option("sourceArchiveDir", archive_dir)
    return reader


def daily_drop_stream(spark: SparkSession, folder: str, clean_source: str | None = None,
                      archive_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """New daily CSV files in ``folder``: file_name and the raw row of each data line."""
    r = spark.readStream.schema(DAILY_CSV).option("header", True).option("pathGlobFilter", "*.csv") \
        .option("maxFileAge", ANY_AGE)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    r = _clean(r, clean_source, archive_dir)
    raw = r.csv(folder)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("Date").alias("trade_date"),
                      F.col("Open").alias("open"), F.col("High").alias("high"),
                      F.col("Low").alias("low"), F.col("Close").alias("close"))


def watch_drop_folder(spark: SparkSession, folder: str, out: str, checkpoint: str, trigger=None,
                      clean_source: str | None = None, archive_dir: str | None = None):
    """Record each new file's name and rows once; rows land in ``out`` by batch."""
    stream = daily_drop_stream(spark, folder, clean_source, archive_dir)

    def land(df, batch_id):
        write_batch_partition(df, out, batch_id)

    q = (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def file_line_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_output(spark, out, "file_name string, trade_date string, batch_id bigint")
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))


def sandbox(spark: SparkSession, folder: str, params: dict, preds_out: str, scaled_out: str, checkpoint: str,
            trigger=None, clean_source: str | None = None, archive_dir: str | None = None):
    """Score each dropped daily file alone and write its scaled rows as a CSV with a header.

    Per file: valid dd.MM.yyyy rows with all prices, one per date, z-scored
    over the file; 10-row windows scored by the model.
    """
    stream = daily_drop_stream(spark, folder, clean_source, archive_dir)

    def handle(df, batch_id):
        rows = D.per_file(df)
        scaled = FT.zscore(rows, ["file_name"], D.DAILY_PRICES) \
            .select("file_name", "trade_date", *D.DAILY_PRICES)
        (scaled.repartition("file_name").sortWithinPartitions("file_name", "trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").option("header", True).csv(scaled_out))
        scaled_ts = scaled.withColumn("_ts", F.to_timestamp("trade_date"))
        win = FT.sequence_windows(scaled_ts, "1 day", FT.DAILY_FEATURES, "close", FT.N_STEPS,
                                  keys=["file_name"], order="_ts").withColumn("trade_date", F.to_date("_ts"))
        preds = score_windows(spark, win, params, keys=("file_name", "trade_date"))
        write_batch_partition(preds, preds_out, batch_id)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def chunk_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                 clean_source: str | None = None, archive_dir: str | None = None,
                 columns=None, chunk_by: str = "file") -> DataFrame:
    """New headerless snapshot chunks with ``chunk``, the chunk's name.

    ``columns`` names the positional columns; the default is the six-column
    hand-off (ingest_timestamp, price, symbol, trade_timestamp, uuid, volume).
    A chunk is one file (``chunk_by="file"``) or one sub-folder of part files
    (``chunk_by="folder"``), so a large snapshot can be written in parallel.
    """
    cols = list(columns or [f.name for f in SNAPSHOT.fields])
    r = spark.readStream.schema(", ".join(f"{c} string" for c in cols)).option("header", False) \
        .option("maxFileAge", ANY_AGE)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if chunk_by == "folder":
        r = r.option("recursiveFileLookup", True).option("pathGlobFilter", "part-*")
    r = _clean(r, clean_source, archive_dir)
    name = (F.col("_metadata.file_name") if chunk_by == "file"
            else F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1))
    raw = r.csv(folder).withColumn("chunk", name)
    return typed_chunk_rows(raw, cols)


def process_chunks(spark: SparkSession, folder: str, fn, checkpoint: str, trigger=None, max_files=None,
                   clean_source: str | None = None, archive_dir: str | None = None, columns=None,
                   chunk_by: str = "file"):
    """Call ``fn(chunk_rows, batch_id)`` once for the new chunks of each cycle.

    A chunk counts as done only when its batch commits, that is when ``fn``
    returns for every symbol in it; a failure leaves it for the next run.
    """
    q = (chunk_stream(spark, folder, max_files, clean_source, archive_dir, columns, chunk_by)
         .writeStream.foreachBatch(fn)
         .option("checkpointLocation", checkpoint).trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def score_chunk_rows(spark: SparkSession, rows: DataFrame, params: dict, width="1 hour") -> DataFrame:
    """Score chunks alone: per (chunk, symbol) bars, z-scores and 10-bar windows.

    Ties in trade time are ordered by ``seq`` when chunks carry it, else by a
    hash of the uuid.
    """
    t = landed_trades(rows)
    if "seq" not in t.columns:
        t = t.withColumn("seq", F.xxhash64("uuid"))
    keys = ["chunk", "symbol"]
    # Scoring reads the bars several times: materialize them once rather than parse the chunk text again for each.
    return score_bars(spark, ohlc_bars(t, width, ["chunk"]).checkpoint(), params, keys, width=width).drop("pos")


def predict_chunks(spark: SparkSession, folder: str, params: dict, store: str, metrics_out: str,
                   checkpoint: str, width="1 second", trigger="600 seconds", columns=None,
                   clean_source: str | None = None, archive_dir: str | None = None, chunk_by: str = "file"):
    """The periodic predictor: score each new snapshot chunk once and store the results.

    Per chunk and symbol: bars, z-scores, 10-bar windows and model outputs. The
    predictions are appended to the store, each micro-batch as a part of its own that a
    retry replaces, with a
    doc_id whose leading 8 hex digits are the run's creation second; per
    chunk and symbol n, RMSE and MAPE go to ``metrics_out``. A chunk counts as
    processed only when its micro-batch commits.
    """
    import hashlib
    import time

    from tradelens.operators.predictions import error_metrics
    from tradelens.sources.store import append_predictions

    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def handle(df, batch_id):
        run_hex = format(int(time.time()), "08x")
        preds = score_chunk_rows(spark, df, params, width).persist()
        doc = F.concat(F.lit(run_hex), F.lpad(F.hex(F.xxhash64("chunk", "symbol", "trade_timestamp")), 16, "0"))
        append_predictions(preds.withColumn("doc_id", F.lower(doc)), store,
                           batch=f"{stream}-{batch_id}")
        write_batch_partition(error_metrics(preds, keys=("chunk", "symbol")), metrics_out, batch_id)
        preds.unpersist()

    return process_chunks(spark, folder, handle, checkpoint, trigger, None, clean_source, archive_dir, columns,
                          chunk_by)
