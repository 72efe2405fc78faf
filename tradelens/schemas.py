"""Declared schemas of the trade data model."""

from pyspark.sql import types as T

# One trade inside a feed message: conditions, price, symbol, epoch-ms time, volume.
TRADE_ITEM = T.StructType([
    T.StructField("c", T.ArrayType(T.StringType(), True), True),
    T.StructField("p", T.DoubleType(), True),
    T.StructField("s", T.StringType(), True),
    T.StructField("t", T.LongType(), True),
    T.StructField("v", T.DoubleType(), True),
])

# A feed message: an array of trades and a type tag.
MESSAGE = T.StructType([
    T.StructField("data", T.ArrayType(TRADE_ITEM, True), True),
    T.StructField("type", T.StringType(), True),
])

# A landed trade, as the ingest stream writes it.
TRADE = T.StructType([
    T.StructField("uuid", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("trade_timestamp", T.TimestampType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("ingest_timestamp", T.TimestampType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("conditions", T.ArrayType(T.StringType(), True), True),
])

TRADE_COLUMNS = [f.name for f in TRADE.fields]

# The headerless CSV snapshot hand-off: six columns in this order.
SNAPSHOT = T.StructType([
    T.StructField("ingest_timestamp", T.TimestampType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("trade_timestamp", T.TimestampType(), True),
    T.StructField("uuid", T.StringType(), True),
    T.StructField("volume", T.DoubleType(), True),
])

# Daily history files: header Date,Open,High,Low,Close with dd.MM.yyyy dates.
DAILY_CSV = T.StructType([
    T.StructField("Date", T.StringType(), True),
    T.StructField("Open", T.DoubleType(), True),
    T.StructField("High", T.DoubleType(), True),
    T.StructField("Low", T.DoubleType(), True),
    T.StructField("Close", T.DoubleType(), True),
])

PREDICTION = T.StructType([
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("trade_timestamp", T.TimestampType(), True),
    T.StructField("y_test", T.DoubleType(), True),
    T.StructField("y_pred", T.DoubleType(), True),
])

MODEL_TENSOR = T.StructType([
    T.StructField("version", T.LongType(), True),
    T.StructField("saved_at", T.TimestampType(), True),
    T.StructField("tensor", T.StringType(), True),
    T.StructField("shape", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("weights", T.ArrayType(T.DoubleType(), True), True),
])
