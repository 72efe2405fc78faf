"""Message log to landed trades, as a checkpointed stream.

Decode each record's bare Avro bytes, emit one row per trade, stamp a fresh
id and the micro-batch time, drop repeats of (uuid, ingest_timestamp) under
a 10-minute watermark on ingest time, and append JSON-lines files of at most
100 rows. Records that do not decode go to a quarantine stream with their
offset. Both queries resume from their checkpoints, so a restart neither
rereads committed records nor skips new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import avro as A
from tradelens.functions.timefns import epoch_millis_to_timestamp
from tradelens.sources.files import ISO_MICROS
from tradelens.streaming.common import run, trigger_kwargs, write_batch_partition, wall_clock

INGEST_COLUMNS = ["uuid", "price", "symbol", "trade_timestamp", "volume", "ingest_timestamp"]


def decoded_log(log_stream: DataFrame) -> DataFrame:
    return A.decode_column(log_stream, "payload", ["log_offset"])


def landed_trades_stream(log_stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Decoded trades with a fresh uuid and the micro-batch time, deduplicated under a watermark.

    ``current_timestamp()`` is fixed per micro-batch in a stream, so all rows
    of a batch share ``ingest_timestamp``. The uuid is minted after the read,
    so the dedup removes rewritten rows of a batch, not redelivered trades.
    """
    rows = decoded_log(log_stream).where("decoded").select(F.explode("data").alias("tr"))
    return (rows.select(F.expr("uuid()").alias("uuid"), F.col("tr.p").alias("price"),
                        F.col("tr.s").alias("symbol"),
                        epoch_millis_to_timestamp(F.col("tr.t")).alias("trade_timestamp"),
                        F.col("tr.v").alias("volume"), F.current_timestamp().alias("ingest_timestamp"))
            .withWatermark("ingest_timestamp", watermark)
            .dropDuplicates(["uuid", "ingest_timestamp"]))


def start_ingest(spark: SparkSession, log_stream: DataFrame, out: str, checkpoint: str, quarantine: str,
                 trigger="3 seconds", max_records: int = 100):
    """Start the landing query and the quarantine query; returns both."""
    landed = (landed_trades_stream(log_stream).writeStream.format("json")
              .option("path", out).option("checkpointLocation", f"{checkpoint}/landed")
              .option("maxRecordsPerFile", max_records).option("timestampFormat", ISO_MICROS)
              .outputMode("append").trigger(**trigger_kwargs(trigger)).start())
    bad = (decoded_log(log_stream).where(~F.col("decoded")).select("log_offset")
           .writeStream.format("parquet").option("path", quarantine)
           .option("checkpointLocation", f"{checkpoint}/quarantine")
           .outputMode("append").trigger(**trigger_kwargs(trigger)).start())
    return landed, bad


def ingest(spark: SparkSession, log_stream_factory, out: str, checkpoint: str, quarantine: str, trigger=None):
    """Run both queries until the log is drained (``trigger`` None) or forever on an interval."""
    landed, bad = start_ingest(spark, log_stream_factory(), out, checkpoint, quarantine, trigger)
    run(landed)
    run(bad)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Landed trades, read by folder so only committed files count."""
    schema = "uuid string, price double, symbol string, trade_timestamp timestamp, volume double, " \
             "ingest_timestamp timestamp"
    return spark.read.schema(schema).option("timestampFormat", ISO_MICROS).json(out)


def stamp_batches(spark: SparkSession, log_stream: DataFrame, out: str, checkpoint: str, clock=wall_clock,
                  trigger=None):
    """Write each trade's (log_offset, pos, batch_id, ingest_timestamp = clock(batch_id)).

    The clock is called once per micro-batch, on the driver, so every row of a
    batch carries the same time; an injected clock makes the column a pure
    function of the batching. A retried batch replaces its own partition.
    """
    rows = decoded_log(log_stream).where("decoded").select(
        "log_offset", F.posexplode("data").alias("pos", "tr")).select(
        "log_offset", F.col("pos").cast("int").alias("pos"))

    def stamp(df, batch_id):
        ts = clock(batch_id)
        write_batch_partition(df.withColumn("ingest_timestamp", F.lit(ts).cast("timestamp")), out, batch_id)

    q = (rows.writeStream.foreachBatch(stamp).option("checkpointLocation", checkpoint)
         .trigger(**trigger_kwargs(trigger)).start())
    return run(q)
