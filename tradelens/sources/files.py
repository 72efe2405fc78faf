"""File sources and sinks: landed JSON lines, CSV snapshots and chunks, daily CSV files.

All readers declare their schema; none infers one. Times in text files are
ISO-8601 with a UTC offset and microseconds, so an instant survives a write
and a read under any session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.frames import with_whole_json
from tradelens.functions.timefns import parse_iso_timestamp
from tradelens.operators import daily as D
from tradelens.schemas import DAILY_CSV, SNAPSHOT, TRADE, TRADE_COLUMNS

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"


def write_trade_json(trades: DataFrame, path: str, max_records: int | None = None, mode: str = "append") -> None:
    """Trades as JSON lines, ISO times with microseconds; at most ``max_records`` rows per file."""
    w = trades.select(*TRADE_COLUMNS).write.mode(mode).option("timestampFormat", ISO_MICROS)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.json(path)


def read_trade_json(spark: SparkSession, path: str, recursive: bool = False) -> tuple[DataFrame, Observation]:
    """(rows, counts): landed trades read with the declared schema.

    A line that is not valid JSON becomes a row of nulls. ``counts.get`` tells, once the rows have been
    read, how many ``lines`` there were and how many ``malformed`` ones. With ``recursive``, every
    ``*.json`` file under the folder tree is read, at any depth, and other files are ignored.
    """
    schema = T.StructType([*TRADE.fields, T.StructField(CORRUPT, T.StringType(), True)])
    r = (spark.read.schema(schema).option("mode", "PERMISSIVE")
         .option("columnNameOfCorruptRecord", CORRUPT).option("timestampFormat", ISO_MICROS))
    if recursive:
        r = r.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    counts, bad = Observation(), F.col(CORRUPT).isNotNull()
    raw = r.json(path).observe(counts, F.count(F.lit(1)).alias("lines"), F.count(F.when(bad, 1)).alias("malformed"))
    return raw.select(*[F.when(~bad, F.col(f.name)).alias(f.name) for f in TRADE.fields]), counts


def load_trade_json(spark: SparkSession, path: str, table: str, counts_out: str) -> DataFrame:
    """Read landed trades into a Parquet ``table`` and write the counts of the same read to ``counts_out``."""
    rows, counts = read_trade_json(spark, path)
    rows.write.parquet(table)
    spark.createDataFrame([counts.get], "lines long, malformed long").write.json(counts_out)
    return spark.read.schema(TRADE).parquet(table)


def load_daily_trade_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load trade files from folders named ``ingest_date=<day>``; returns the counts of each day.

    A line that isn't one complete JSON object gives no trade, not even a partial one. One pass writes
    loaded trades to ``out/malformed=false`` and, unchanged and with the file they came from, the other
    lines to ``out/malformed=true``. Blank lines count as malformed.
    """
    lines = with_whole_json(spark.read.text(path).select("ingest_date", "value", F.col("_metadata.file_path").alias("file")),
                            "value")
    bad = ~F.expr("coalesce(schema_of_variant(_v) LIKE 'OBJECT%', false)")
    trade = F.when(~bad, F.from_json("value", TRADE, {"timestampFormat": ISO_MICROS}))
    (lines.select("ingest_date", bad.alias("malformed"), trade.alias("t"), F.when(bad, F.col("value")).alias("line"), "file")
     .select("malformed", "ingest_date", "t.*", "line", "file").write.partitionBy("malformed", "ingest_date").parquet(out))
    return (spark.read.parquet(out).groupBy(F.col("ingest_date").cast("date").alias("ingest_date"))
            .agg(F.count("*").alias("n_lines"), F.count_if(~F.col("malformed").cast("boolean")).alias("n_trades"),
                 F.count_if(F.col("malformed").cast("boolean")).alias("n_malformed")))


def compact_json_lines(spark: SparkSession, src: str, dst: str, n_files: int) -> None:
    """Merge every ``*.json`` file under ``src`` into at most ``n_files`` files, lines unchanged.

    Lines are moved as text, never parsed, so bytes are kept; ``coalesce``
    merges input splits without a shuffle.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
             .text(src))
    lines.coalesce(n_files).write.mode("errorifexists").text(dst)


SNAPSHOT_COLUMNS = ["ingest_timestamp", "price", "seq", "symbol", "trade_timestamp", "uuid", "volume"]


def write_snapshot_csv(trades: DataFrame, path: str, columns=SNAPSHOT_COLUMNS, n_files: int | None = None) -> None:
    """Overwrite a headerless CSV snapshot: the given columns in order, ISO times."""
    out = trades.select(*columns)
    if n_files:
        out = out.repartition(n_files)
    (out.write.mode("overwrite").option("header", False).option("timestampFormat", ISO_MICROS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_snapshot_csv(spark: SparkSession, path: str, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    raw = spark.read.schema(", ".join(f"{c} string" for c in columns)).option("header", False).csv(path)
    return raw.select(*[parse_iso_timestamp(F.col(c)).alias(c) if _TEXT_TYPES[c] == "timestamp"
                        else F.col(c).cast(_TEXT_TYPES[c]).alias(c) for c in columns])


def read_trade_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Headerless six-column CSV chunks named by position, plus ``chunk``, the file's name."""
    cols = [f.name for f in SNAPSHOT.fields]
    raw = (spark.read.schema(", ".join(f"{c} string" for c in cols)).option("header", False)
           .csv(path).withColumn("chunk", F.col("_metadata.file_name")))
    return typed_chunk_rows(raw)


_TEXT_TYPES = {"ingest_timestamp": "timestamp", "trade_timestamp": "timestamp", "price": "double",
               "volume": "double", "seq": "bigint", "symbol": "string", "uuid": "string"}


def typed_chunk_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Typed trade columns from text: ISO-8601 times, numbers, text unchanged; ``chunk`` kept."""
    cols = list(columns or [f.name for f in SNAPSHOT.fields])
    return raw.select(*[parse_iso_timestamp(F.col(c)).alias(c) if _TEXT_TYPES[c] == "timestamp"
                        else F.col(c).cast(_TEXT_TYPES[c]).alias(c) for c in cols], F.col("chunk"))


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily CSV files with header Date,Open,High,Low,Close; one row per data line.

    ``file_name`` is the file's name; the date is parsed as dd.MM.yyyy and is
    null in any other form; empty fields are null. Nothing is filtered.
    """
    raw = (spark.read.schema(DAILY_CSV).option("header", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.csv").csv(path))
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      D.parse_day(F.col("Date")).alias("trade_date"),
                      F.col("Open").alias("open"), F.col("High").alias("high"),
                      F.col("Low").alias("low"), F.col("Close").alias("close"))


def write_daily_csv(rows: DataFrame, path: str, key: str = "file_name") -> None:
    """One CSV with a header per ``key`` value (a sub-folder each), rows in date order."""
    (rows.repartition(key).sortWithinPartitions(key, "trade_date")
     .write.mode("errorifexists").partitionBy(key).option("header", True).csv(path))


def read_partitioned_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
