"""The prediction store and other keyed tables kept as partitioned Parquet.

Appends add files; merges rewrite only the partitions their batch touches,
with Spark's dynamic partition overwrite. The merged rows are checkpointed
to the shared checkpoint folder before the overwrite, so the job never
reads the files it is replacing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.timefns import utc_date

PREDICTION_COLUMNS = ["doc_id", "symbol", "trade_timestamp", "y_test", "y_pred"]


STORE_SCHEMA = ("doc_id string, trade_timestamp timestamp, y_test double, y_pred double, "
                "symbol string, batch string")


def append_predictions(preds: DataFrame, store: str, batch: str | None = None) -> None:
    """Append prediction rows to a store partitioned by symbol and batch.

    Writing a named ``batch`` again replaces what it wrote before, so a retried micro-batch
    leaves no row twice. Without a name every call is a batch of its own.

    Rows are range-partitioned on (symbol, trade_timestamp) first, so each
    task writes a contiguous key range (few files per symbol), while a busy
    symbol is still split by time across tasks.
    """
    (preds.select(*PREDICTION_COLUMNS, F.lit(batch or uuid.uuid4().hex).alias("batch"))
     .repartitionByRange("symbol", "trade_timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol", "batch").parquet(store))


def read_predictions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*PREDICTION_COLUMNS)


def scan_predictions(spark: SparkSession, store: str, symbol: str) -> DataFrame:
    """All stored rows of one symbol; the filter prunes the store to that symbol's partition."""
    return (spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("symbol") == F.lit(symbol))
            .select("doc_id", "trade_timestamp", "y_test", "y_pred"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def merge_keyed(spark: SparkSession, batch: DataFrame, table: str, keys: list[str],
                partition_cols: list[str], pick) -> None:
    """Upsert ``batch`` into ``table``: per key, ``pick`` chooses among stored and new rows.

    Only partitions that the batch touches are read back, merged and
    rewritten; all other partitions keep their files.
    """
    cols = batch.columns
    if _exists(spark, table):
        touched = batch.select(*partition_cols).distinct()
        stored = spark.read.parquet(table).join(touched, partition_cols, "left_semi").select(*cols)
        merged = pick(stored.unionByName(batch))
    else:
        merged = pick(batch)
    merged = merged.select(*cols).repartitionByRange(*partition_cols, *keys).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(table))


def merge_predictions(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Keep one row per (symbol, trade_timestamp): the greatest doc_id. Rerunning a batch changes nothing.

    The table is partitioned by the UTC day of the bar; a batch rewrites only
    the days it touches.
    """
    from tradelens.operators.predictions import latest_per_bar

    b = batch.select("symbol", "trade_timestamp", "doc_id", "y_test", "y_pred") \
        .withColumn("trade_date", utc_date(F.col("trade_timestamp")))

    def pick(df):
        return latest_per_bar(df).withColumn("trade_date", utc_date(F.col("trade_timestamp")))

    merge_keyed(spark, b, table, ["symbol", "trade_timestamp"], ["trade_date"], pick)


def read_merged_predictions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("symbol", "trade_timestamp", "doc_id", "y_test", "y_pred")
