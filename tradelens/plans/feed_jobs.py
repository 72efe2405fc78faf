"""Feed and message-log jobs: frames to validated messages, Avro records, and trades.

Each job takes (spark, folder) and reads ``feed_frames``, ``watchlists``,
``trades`` or ``trade_log`` from the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import avro as A
from tradelens.functions import frames as FR
from tradelens.functions.timefns import epoch_millis_to_timestamp
from tradelens.operators.series import global_index
from tradelens.session import run_dir
from tradelens.sources.tables import read_table

# The watchlist the registered subscription job follows.
SUBSCRIPTION_WATCHLIST = 1017


# ---- feed frames ---------------------------------------------------------

def subscribed_trades(frames: DataFrame, watchlists: DataFrame, watchlist_id: int) -> DataFrame:
    """Trades of accepted frames whose symbol is an entry of the watchlist.

    Tickers are split on ',' with no trimming or case folding; empty entries
    are ignored. The ticker set is joined, not collected, so a list of any
    length works; the optimizer broadcasts it when it is small.
    """
    tickers = (watchlists.where(F.col("watchlist_id") == F.lit(watchlist_id))
               .select(F.explode(F.split(F.col("tickers"), ",", -1)).alias("symbol"))
               .where(F.col("symbol") != "").distinct())
    accepted = FR.classify_frames(frames).where(F.col("reason").isNull())
    trades = accepted.select("frame_id", F.posexplode("data").alias("pos", "tr")) \
        .select("frame_id", F.col("pos").cast("int").alias("pos"), F.col("tr.s").alias("symbol"),
                F.col("tr.p").alias("price"), F.col("tr.t").alias("t"))
    return trades.join(tickers, "symbol", "left_semi").select("frame_id", "pos", "symbol", "price", "t")


def publish_frames(frames: DataFrame):
    """(accepted, rejected): accepted frames with their encoded message, rejects with a reason."""
    classified = FR.classify_frames(frames).withColumn("_recv_us", F.unix_micros("received_at"))
    ok = classified.where(F.col("reason").isNull()).withColumnRenamed("message_type", "type")
    encoded = A.encode_column(ok, ["frame_id", "_recv_us"], "data", "type", "value")
    accepted = encoded.select("frame_id", F.timestamp_micros("_recv_us").alias("received_at"), "value")
    rejected = classified.where(F.col("reason").isNotNull()).select("frame_id", "reason")
    return accepted, rejected


def to_message_log(accepted: DataFrame) -> DataFrame:
    """One unkeyed record per accepted frame, offsets from 0 in (received_at, frame_id) order."""
    return global_index(accepted, ["received_at", "frame_id"], "log_offset") \
        .select("log_offset", "frame_id", "value")


def write_message_log(log: DataFrame, path: str) -> None:
    """Write the log's file stand-in: Parquet with a binary value, sorted by offset."""
    log.repartitionByRange("log_offset").sortWithinPartitions("log_offset") \
        .write.mode("errorifexists").parquet(path)


def write_message_log_kafka(log: DataFrame, servers: str, topic: str) -> None:
    """Publish records to a Kafka topic with no key (needs the Kafka connector)."""
    (log.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def parse_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    return FR.parse_frames(read_table(spark, folder, "feed_frames"))


def valid_frames_job(spark, folder):
    return FR.route_frames(read_table(spark, folder, "feed_frames"), run_dir(spark, "frame-rejects"))


def frame_rejects_job(spark, folder):
    return FR.frame_rejects(read_table(spark, folder, "feed_frames"))


def ticker_subscription_job(spark, folder):
    return subscribed_trades(read_table(spark, folder, "feed_frames"),
                             read_table(spark, folder, "watchlists"), SUBSCRIPTION_WATCHLIST)


def feed_publish_job(spark, folder):
    """Accepted frames with their Avro message; rejects are written beside, with a reason."""
    accepted, rejected = publish_frames(read_table(spark, folder, "feed_frames"))
    rejected.write.parquet(run_dir(spark, "frame-rejects"))
    return accepted


def message_publish_job(spark, folder):
    """Publish accepted frames to the log's file stand-in and read the log back."""
    accepted, _ = publish_frames(read_table(spark, folder, "feed_frames"))
    path = run_dir(spark, "message-log")
    write_message_log(to_message_log(accepted), path)
    return spark.read.parquet(path).select("log_offset", "frame_id", "value")


# ---- trades to messages --------------------------------------------------

def trade_messages(trades: DataFrame, group_size: int = 8) -> DataFrame:
    """Messages of up to ``group_size`` consecutive source positions: group_id, data, type.

    Trades repeating a uuid count once; each group's trades are ordered by seq.
    Copies of a uuid share its seq and so its group, so repeats are removed
    inside the (bounded) group rather than by a separate shuffle of all trades.
    """
    item = F.struct(F.col("seq"), F.col("uuid"), F.col("conditions").alias("c"), F.col("price").alias("p"),
                    F.col("symbol").alias("s"), F.unix_millis("trade_timestamp").alias("t"),
                    F.col("volume").alias("v"))
    grouped = trades.groupBy(F.floor(F.col("seq") / group_size).cast("long").alias("group_id")) \
        .agg(F.collect_list(item).alias("_items"))
    one_per_uuid = F.array_sort(F.array_distinct("_items"))
    data = F.transform(one_per_uuid, lambda x: F.struct(x["c"].alias("c"), x["p"].alias("p"), x["s"].alias("s"),
                                                        x["t"].alias("t"), x["v"].alias("v")))
    return grouped.select("group_id", data.alias("data"), F.lit("trade").alias("type"))


def avro_encode_job(spark, folder):
    msgs = trade_messages(read_table(spark, folder, "trades"))
    return A.encode_column(msgs, ["group_id"], "data", "type", "value")


# ---- message log to trades -----------------------------------------------

def decode_log(log: DataFrame) -> DataFrame:
    """log_offset, message_type, data, decoded: damaged records decode to nulls."""
    return A.decode_column(log, "payload", ["log_offset"])


def explode_messages(decoded: DataFrame) -> DataFrame:
    """One row per trade of each decoded record, with its position and the message type."""
    return decoded.where(F.col("decoded")).select(
        "log_offset", "message_type", F.posexplode("data").alias("pos", "tr")
    ).select("log_offset", F.col("pos").cast("int").alias("pos"), "message_type",
             F.col("tr.c").alias("conditions"), F.col("tr.p").alias("p"), F.col("tr.s").alias("s"),
             F.col("tr.t").alias("t"), F.col("tr.v").alias("v"))


def flatten(exploded: DataFrame) -> DataFrame:
    """Landed trade names; conditions and message type are dropped; time stays epoch ms."""
    return exploded.select("log_offset", "pos", F.col("p").alias("price"), F.col("s").alias("symbol"),
                           F.col("t").alias("trade_timestamp"), F.col("v").alias("volume"))


def replay_safe_id(*cols: str):
    """A UUID-shaped id hashed from the record position: the same on every replay."""
    h = F.sha2(F.concat_ws(":", *[F.col(c).cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def log_trades(spark, folder) -> DataFrame:
    return explode_messages(decode_log(read_table(spark, folder, "trade_log")))


def avro_decode_job(spark, folder):
    return decode_log(read_table(spark, folder, "trade_log")).select("log_offset", "message_type", "data")


def explode_trades_job(spark, folder):
    return log_trades(spark, folder)


def flatten_trades_job(spark, folder):
    return flatten(log_trades(spark, folder))


def epoch_to_timestamp_job(spark, folder):
    return log_trades(spark, folder).select(
        "log_offset", "pos", "t", epoch_millis_to_timestamp(F.col("t")).alias("trade_timestamp"))


def trade_id_job(spark, folder):
    return log_trades(spark, folder).select("log_offset", "pos",
                                            replay_safe_id("log_offset", "pos").alias("trade_id"))


# DuckDB statements for the frame checks. DuckDB reports a JSON value's kind
# with json_type: VARCHAR, BIGINT, UBIGINT, DOUBLE, NULL, OBJECT or ARRAY.

_ELEM_OK = """coalesce(json_type(e) = 'OBJECT'
   AND json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
   AND json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
   AND json_type(e, '$.s') = 'VARCHAR'
   AND (json_type(e, '$.t') = 'BIGINT'
        OR (json_type(e, '$.t') = 'UBIGINT' AND json_extract_string(e, '$.t')::HUGEINT <= 9223372036854775807))
   AND (json_type(e, '$.c') IS NULL OR json_type(e, '$.c') = 'NULL'
        OR (json_type(e, '$.c') = 'ARRAY'
            AND list_bool_and(list_transform(json_extract(e, '$.c[*]'), lambda i: json_type(i) IN ('VARCHAR', 'NULL'))) IS NOT FALSE)),
   false)"""

_CLASSIFIED_CTE = f"""
f AS (SELECT frame_id, received_at, payload,
             coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS is_obj
      FROM feed_frames),
g AS (SELECT *, CASE WHEN is_obj THEN json_type(payload, '$.data') END AS dk,
                CASE WHEN is_obj THEN json_type(payload, '$.type') END AS tk,
                CASE WHEN is_obj AND json_type(payload, '$.data') = 'ARRAY'
                     THEN json_extract(payload, '$.data[*]') END AS elems
      FROM f),
classified AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'not_json'
                 WHEN dk IS DISTINCT FROM 'ARRAY' THEN 'no_data'
                 WHEN tk IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
                 WHEN list_bool_and(list_transform(elems, lambda e: {_ELEM_OK})) IS FALSE THEN 'bad_trade' END AS reason
  FROM g)"""

VALID_FRAMES_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT frame_id, received_at, json_extract_string(payload, '$.type') AS message_type,
       CAST(len(elems) AS INTEGER) AS n_trades
FROM classified WHERE reason IS NULL"""

FRAME_REJECTS_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT frame_id, received_at, reason FROM classified WHERE reason IS NOT NULL"""

TICKER_SUBSCRIPTION_SQL = "WITH" + _CLASSIFIED_CTE + """,
tickers AS (SELECT DISTINCT unnest(string_split(tickers, ',')) AS symbol
            FROM watchlists WHERE watchlist_id = 1017),
trades AS (SELECT frame_id, CAST(i - 1 AS INTEGER) AS pos, elems[i] AS e
           FROM classified, range(1, len(elems) + 1) r(i) WHERE reason IS NULL)
SELECT frame_id, pos, json_extract_string(e, '$.s') AS symbol,
       CAST(json_extract(e, '$.p') AS DOUBLE) AS price, CAST(json_extract(e, '$.t') AS BIGINT) AS t
FROM trades WHERE json_extract_string(e, '$.s') IN (SELECT symbol FROM tickers WHERE symbol <> '')"""
