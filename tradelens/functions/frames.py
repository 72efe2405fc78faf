"""Feed frames: JSON text to nested trade messages, validation and reject reasons.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON
value's kind (string, integer, decimal, double, null, object, array). Every
check is a built-in expression, so parsing stays inside generated code with
no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kind(path_expr: str) -> str:
    return f"schema_of_variant({path_expr})"


_NUM_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
_INT_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def _element_kinds(e: str) -> str:
    """Each data element with the JSON kind of its fields, each computed once."""
    items = f"try_variant_get({e}, '$.c', 'array<variant>')"
    c_ok = (f"(variant_get({e}, '$.c') IS NULL OR is_variant_null(variant_get({e}, '$.c')) OR "
            f"({items} IS NOT NULL AND forall({items}, i -> i IS NULL OR is_variant_null(i) "
            f"OR schema_of_variant(i) = 'STRING')))")
    return (f"named_struct('e', {e}, 'obj', coalesce({_kind(e)} LIKE 'OBJECT%', false), "
            f"'pk', {_field_kind(e, 'p')}, 'vk', {_field_kind(e, 'v')}, "
            f"'sk', {_field_kind(e, 's')}, 'tk', {_field_kind(e, 't')}, 'c_ok', {c_ok})")


def _field_kind(e: str, field: str) -> str:
    path = "'$." + field + "'"
    return _kind(f"variant_get({e}, {path})")


def _num(k: str) -> str:
    return f"coalesce({k} IN {_NUM_KINDS} OR {k} LIKE 'DECIMAL%', false)"


def _trade_ok(k: str) -> str:
    return (f"({k}.obj AND {_num(k + '.pk')} AND {_num(k + '.vk')} AND coalesce({k}.sk = 'STRING', false) "
            f"AND coalesce({k}.tk IN {_INT_KINDS}, false) AND {k}.c_ok)")


def _trade_struct(k: str) -> str:
    """One data element as (c, p, s, t, v); each field null when absent or of the wrong kind."""
    e = f"{k}.e"
    return (f"CASE WHEN {k}.obj THEN named_struct("
            f"'c', CASE WHEN {k}.c_ok THEN try_variant_get({e}, '$.c', 'array<string>') END, "
            f"'p', CASE WHEN {_num(k + '.pk')} THEN try_variant_get({e}, '$.p', 'double') END, "
            f"'s', CASE WHEN coalesce({k}.sk = 'STRING', false) THEN try_variant_get({e}, '$.s', 'string') END, "
            f"'t', CASE WHEN coalesce({k}.tk IN {_INT_KINDS}, false) THEN try_variant_get({e}, '$.t', 'bigint') END, "
            f"'v', CASE WHEN {_num(k + '.vk')} THEN try_variant_get({e}, '$.v', 'double') END) END")


_IS_OBJECT = "coalesce(schema_of_variant(_v) LIKE 'OBJECT%', false)"
_TYPE_IS_STRING = "coalesce(schema_of_variant(variant_get(_v, '$.type')) = 'STRING', false)"


def with_whole_json(df: DataFrame, text: str) -> DataFrame:
    """Add ``_v``: the text's JSON value, null unless the text is that one value and nothing else."""
    # The parser stops after the first value and doesn't look at the rest. Only a text that is one
    # whole JSON value makes an array of exactly two items, itself and its own hash.
    return (df.withColumn("_hash", F.sha2(F.col(text), 256))
            .withColumn("_pair", F.expr(f"try_variant_get(try_parse_json(concat('[', {text}, ',\"', _hash, '\"]')), "
                                        "'$', 'array<variant>')"))
            .withColumn("_v", F.expr("CASE WHEN size(_pair) = 2 AND try_variant_get(_pair[1], '$', 'string') = _hash "
                                     "THEN _pair[0] END")).drop("_hash", "_pair"))


def with_variant(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse the payload once into ``_v``, and each data element's field kinds into ``_k``.

    Of a key that an object repeats, the last value counts; the session is set to allow such keys.
    """
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    v = with_whole_json(frames, payload)
    return v.withColumn("_k", F.expr(
        f"CASE WHEN {_IS_OBJECT} THEN transform(try_variant_get(_v, '$.data', 'array<variant>'), "
        f"e -> {_element_kinds('e')}) END"))


def message_columns() -> list[Column]:
    """message_type, data and corrupt of a frame parsed by ``with_variant``."""
    return [
        F.expr(f"CASE WHEN {_IS_OBJECT} AND {_TYPE_IS_STRING} "
               f"THEN try_variant_get(_v, '$.type', 'string') END").alias("message_type"),
        F.expr(f"transform(_k, k -> {_trade_struct('k')})")
        .cast("array<struct<c:array<string>,p:double,s:string,t:bigint,v:double>>").alias("data"),
        F.expr(f"NOT {_IS_OBJECT}").alias("corrupt"),
    ]


def reject_reason() -> Column:
    """The first reason a parsed frame may not be published, or null when it may."""
    return F.expr(
        f"CASE WHEN NOT {_IS_OBJECT} THEN 'not_json' "
        f"WHEN _k IS NULL THEN 'no_data' "
        f"WHEN NOT {_TYPE_IS_STRING} THEN 'no_type' "
        f"WHEN NOT forall(_k, k -> {_trade_ok('k')}) THEN 'bad_trade' END")


def parse_frames(frames: DataFrame) -> DataFrame:
    """One row per frame: frame_id, message_type, data, corrupt."""
    return with_variant(frames).select("frame_id", *message_columns())


def classify_frames(frames: DataFrame) -> DataFrame:
    """Frames with their parsed message and reject reason (null when accepted)."""
    return with_variant(frames).select("frame_id", "received_at", *message_columns(),
                                       reject_reason().alias("reason"))


def valid_frames(frames: DataFrame) -> DataFrame:
    """Accepted frames: frame_id, received_at, message_type and the number of trades."""
    return (classify_frames(frames).where(F.col("reason").isNull())
            .select("frame_id", "received_at", "message_type", F.size("data").alias("n_trades")))


def route_frames(frames: DataFrame, rejects: str) -> DataFrame:
    """Accepted frames; the others are written to ``rejects`` as Parquet, each with its reason.

    Frames are parsed once; what is kept of them for both parts is checkpointed.
    """
    sorted_out = classify_frames(frames).withColumn("n_trades", F.size("data")).drop("data", "corrupt").checkpoint()
    (sorted_out.where(F.col("reason").isNotNull()).select("frame_id", "received_at", "reason")
     .write.parquet(rejects))
    return sorted_out.where(F.col("reason").isNull()).select("frame_id", "received_at", "message_type", "n_trades")


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that may not be published, with the first reason each fails."""
    return (classify_frames(frames).where(F.col("reason").isNotNull())
            .select("frame_id", "received_at", "reason"))
