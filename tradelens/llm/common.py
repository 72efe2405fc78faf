"""Small pieces that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder once and read it from there.

    Lineage ends at the written files, so a lost executor costs a re-read and never a rerun
    of the steps before. Unlike a checkpoint, the files tell the optimizer their size and
    carry no constraints over, which would pile up in loops.
    """
    path = run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` in one, so that no name in it can clash with an operator's own."""
    others = [c for c in docs.columns if c not in used]
    if others == ["_others"]:  # it was done before
        return docs
    return docs.select(*used, F.struct(*others).alias("_others")) if others else docs.select(*used)


def put_back(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """``columns`` of the table that was given to ``set_aside``, then the columns ``added``."""
    others = df.schema["_others"].dataType.names if "_others" in df.columns else []
    return df.select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in columns
                       if c not in added], *added)


def hash128(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of the columns, together a 128-bit key."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, marked for broadcast only if its counted rows are at most ``max_rows``.

    Meant for narrow, materialized tables; beyond the bound the join shuffles.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def draw_per_label(rows: DataFrame, most: int, tie: str = "text") -> DataFrame:
    """At most ``most`` rows of each ``label``: those with the smallest ``draw``, a 64-bit hash.

    The label's count tells which hashes can be among them, so only about twice as many
    rows as wanted are sorted, however many there are. Adds ``turn``, the place from 1.
    There are few labels: a model holds something for each.
    """
    sizes = rows.groupBy("label").agg(F.count("*").alias("rows"))
    bound = (F.lit(2.0 * most + 100) / F.col("rows") - 0.5) * 2.0**64
    turn = Window.partitionBy("label").orderBy("draw", tie)
    return (rows.join(F.broadcast(sizes), "label").filter(F.col("draw").cast("double") <= bound)
            .withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= most).drop("rows"))


def by_length(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` characters of text, at least one row each."""
    chars = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(chars):
        stop = max(at + 1, int(np.searchsorted(chars, (chars[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop
