"""Reading the stored tables and landing trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_trades(trades: DataFrame) -> DataFrame:
    """Trades with repeats of (uuid, ingest_timestamp) counted once.

    A repeated pair is a rewritten micro-batch, so the rows are identical and
    any one may stay. Trades of equal content under another uuid are real and
    all stay. The shuffle is on a high-cardinality id, so no key is hot.
    """
    return trades.dropDuplicates(["uuid", "ingest_timestamp"])
