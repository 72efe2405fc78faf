"""Streams of landed trades: JSON sink, dedup, bars, per-batch callbacks and the snapshot cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators.bars import merge_parts, single_trade_parts
from tradelens.schemas import TRADE_COLUMNS
from tradelens.sources.files import ISO_MICROS, write_snapshot_csv
from tradelens.sources.tables import landed_trades
from tradelens.streaming.live import merge_bars
from tradelens.streaming.common import run, trigger_kwargs, write_batch_partition


def json_sink(stream: DataFrame, out: str, checkpoint: str, max_records: int = 100, trigger=None,
              tasks: int | None = None):
    """Append trades as JSON lines, at most ``max_records`` per file, committed by checkpoint.

    Small files take far longer to write than their rows to read. ``tasks`` deals a backlog's rows evenly to so
    many tasks, however few files it comes in.
    """
    rows = stream.select(*TRADE_COLUMNS)
    q = ((rows.repartition(tasks) if tasks else rows).writeStream.format("json").option("path", out)
         .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", max_records)
         .option("timestampFormat", ISO_MICROS).outputMode("append")
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def dedup_stream(stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Drop repeats of (uuid, ingest_timestamp); state is bounded by a watermark on ingest time.

    A copy within the watermark span is always dropped; trade time plays no
    part, so an old trade is never late.
    """
    return stream.withWatermark("ingest_timestamp", watermark).dropDuplicates(["uuid", "ingest_timestamp"])


def append_parquet(stream: DataFrame, out: str, checkpoint: str, trigger=None):
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def stream_bars(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, width="1 second",
                trigger="600 seconds"):
    """Keep OHLC bars of all trades so far in ``out``; ``live.read_bars`` reads them.

    Each cycle joins the new trades into the bars of the days they fall on. The stream itself holds no
    state, and a trade that lands days late still counts in its own bar. Repeats
    of (uuid, ingest_timestamp), and cycles that run again, can't change a bar.
    """
    def merge(df, batch_id):
        if not df.isEmpty():
            merge_bars(spark, merge_parts(single_trade_parts(df, width)), out)

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def batch_callback(stream: DataFrame, out: str, checkpoint: str, fn=None, trigger=None):
    """Hand each micro-batch, deduplicated on (uuid, ingest_timestamp), to ``fn(df, batch_id)``.

    The default function writes the batch into its own batch_id partition, so
    a retried batch replaces its rows instead of adding to them.
    """
    fn = fn or (lambda df, batch_id: write_batch_partition(df.select("uuid", "ingest_timestamp"), out, batch_id))
    q = (dedup_stream(stream).writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def snapshot_cycle(spark: SparkSession, landed_stream: DataFrame, read_all, out: str, checkpoint: str,
                   trigger="600 seconds", n_files: int | None = None):
    """Each cycle with new landed files, rebuild the snapshot from all history and overwrite it.

    ``read_all()`` returns every landed trade; repeats of (uuid,
    ingest_timestamp) are removed and conditions dropped.
    """
    def rebuild(df, batch_id):
        snapshot_rebuild(read_all(), out, n_files)

    q = (landed_stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)


def snapshot_rebuild(trades: DataFrame, out: str, n_files: int | None = None) -> None:
    write_snapshot_csv(landed_trades(trades.drop("conditions")), out, n_files=n_files)
