"""Stream sources, triggers and idempotent batch writers shared by the streaming jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("log_time", T.TimestampType(), True),
    T.StructField("payload", T.BinaryType(), True),
])


# File streams by default pass over files that are a week older than the newest; here every file counts.
ANY_AGE = "36500d"


def trigger_kwargs(trigger) -> dict:
    """'available' drains what is there and stops; a duration runs micro-batches on that interval."""
    if trigger in (None, "available", "availableNow"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def run(query, timeout_s: float | None = None):
    """Wait for a query that drains its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def message_log_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                       max_files: int | None = None) -> DataFrame:
    """The message log as a stream from its first record: log_offset, log_time, payload.

    With ``kafka`` options (servers, topic) the Kafka source reads from the
    earliest offset and carries on past offsets that have gone missing
    (``failOnDataLoss`` false); this needs the Kafka connector. Otherwise
    ``path`` is a folder of the log's Parquet stand-in; gaps in offsets are
    simply absent records.
    """
    if kafka is not None:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", kafka["servers"]).option("subscribe", kafka["topic"])
                .option("startingOffsets", "earliest").option("failOnDataLoss", "false").load()
                .select(F.col("offset").alias("log_offset"), F.col("timestamp").alias("log_time"),
                        F.col("value").alias("payload")))
    r = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                 fmt: str = "parquet", **options) -> DataFrame:
    r = spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_AGE)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def wall_clock(batch_id: int) -> _dt.datetime:
    """The default ingest clock: UTC wall time when the micro-batch starts."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a micro-batch into its own ``batch_id`` partition, replacing what a retry left there."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").format(fmt).save(path))


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink's Parquet output with a declared schema; empty when the sink wrote nothing yet.

    ``batch_id`` partition values are read as bigint, not inferred.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(conf).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
