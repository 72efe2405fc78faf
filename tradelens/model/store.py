"""Versioned model weights kept as a table: (version, saved_at, tensor, shape, weights).

A version is usable when it holds exactly the eight tensors of the model,
each with its expected shape and as many weights as the shape holds, and
every weight is finite. Only a usable version is ever loaded, and only
finite weights are ever saved.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.model import lstm as L
from tradelens.schemas import MODEL_TENSOR

EXPECTED_SHAPES = L.shapes()


def _expected_shape_col():
    m = F.create_map(*[x for k, s in EXPECTED_SHAPES.items() for x in (F.lit(k), F.array(*[F.lit(d) for d in s]))])
    return m[F.col("tensor")]


def audit(store: DataFrame) -> DataFrame:
    """One row per version: latest saved_at, tensors, weights, finite and usable."""
    t = store.dropDuplicates(["version", "tensor"])
    finite = F.forall("weights", lambda w: ~F.isnan(w) & (F.abs(w) != F.lit(float("inf"))))
    size_ok = F.size("weights") == F.aggregate("shape", F.lit(1).cast("long"), lambda a, d: a * d)
    shape_ok = F.coalesce(F.col("shape") == _expected_shape_col(), F.lit(False)) & size_ok
    per = t.select("version", "saved_at", "tensor", F.size("weights").alias("_n"),
                   F.coalesce(finite, F.lit(False)).alias("_finite"), shape_ok.alias("_ok"))
    out = per.groupBy("version").agg(
        F.max("saved_at").alias("saved_at"),
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum("_n").cast("long").alias("n_values"),
        F.bool_and("_finite").alias("finite"),
        F.bool_and("_ok").alias("_all_ok"),
        F.count_distinct(F.when(F.col("_ok"), F.col("tensor"))).alias("_n_ok"),
    )
    usable = F.col("finite") & F.col("_all_ok") & (F.col("n_tensors") == len(L.TENSORS)) & \
        (F.col("_n_ok") == len(L.TENSORS))
    return out.select("version", "saved_at", "n_tensors", "n_values", "finite", usable.alias("usable"))


def latest_usable_version(store: DataFrame):
    row = audit(store).where("usable").agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def max_version(store: DataFrame) -> int:
    row = store.agg(F.max("version").alias("v")).first()
    return 0 if row is None or row.v is None else int(row.v)


def version_tensors(store: DataFrame, version: int) -> DataFrame:
    return (store.where(F.col("version") == F.lit(version)).dropDuplicates(["version", "tensor"])
            .select("version", "tensor", "shape", "weights"))


def load_params(store: DataFrame, version: int | None = None):
    """(version, params) of the given or latest usable version; the size is fixed by the check."""
    if version is None:
        version = latest_usable_version(store)
    if version is None:
        return None, None
    rows = version_tensors(store, version).collect()
    params = {r.tensor: np.asarray(r.weights, dtype=np.float64).reshape(r.shape) for r in rows}
    if set(params) != set(L.TENSORS):
        raise ValueError(f"version {version} is incomplete")
    return version, params


def params_frame(spark: SparkSession, version: int, params: dict, saved_at=None) -> DataFrame:
    saved_at = saved_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(int(version), saved_at, k, [int(d) for d in np.shape(params[k])],
             [float(x) for x in np.ravel(params[k])]) for k in L.TENSORS]
    return spark.createDataFrame(rows, MODEL_TENSOR)


def save_version(spark: SparkSession, store_path: str, version: int, params: dict) -> bool:
    """Append a version to the store folder; refuse (False) when any weight is not finite."""
    if not L.all_finite(params):
        return False
    params_frame(spark, version, params).write.mode("append").parquet(store_path)
    return True
