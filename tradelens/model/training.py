"""Data-parallel LSTM training as Spark jobs (federated averaging).

The training windows are numbered in time order and cut into shards of at
most ``max_shard_rows`` consecutive windows. Each round broadcasts the
weights and Adam state; a task trains several shards side by side, each with
weights of its own; every shard trains ``sync_every`` passes over its
windows in order, with batch 4 and no shuffling; the shards' weights and
optimizer state are then averaged, weighted by sample count (federated
averaging with local epochs, McMahan et al., 2017). The averaging is a tree
aggregation of the shards' model-sized vectors on the executors, so the
driver only ever holds one model. With a single shard this is exactly
sequential training.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.model import lstm as L
from tradelens.operators.series import global_index



def prepare_shards(windows: DataFrame, order: list[str], max_shard_rows: int = 1024) -> DataFrame:
    """Windows numbered in ``order`` with a shard id; checkpointed for reuse across epochs.

    """
    idx = global_index(windows.select(*order, F.flatten("x").alias("xf"), F.col("y")), order, "_i")
    return idx.select(F.floor(F.col("_i") / max_shard_rows).cast("long").alias("shard"),
                      "_i", "xf", "y").checkpoint()


SIDE_BY_SIDE = 8


def train(spark: SparkSession, shards: DataFrame, params: dict, epochs: int = 100, batch_size: int = 4,
          lr: float = 0.001, clip_norm=None, n_steps: int = 10, n_features: int = 3, sync_every: int = 10):
    """Train from ``params``; returns (params, losses), the mean training loss of each epoch.

    Shards train in the precision of ``params``; their sums and averages are in double precision.
    """
    shape_map = {k: np.shape(v) for k, v in params.items()}
    units = shape_map["lstm_1/recurrent_kernel"][0]
    start = L.pack(params)
    n_par, dtype = len(start), start.dtype
    state = {"w": start, "m": np.zeros(n_par, dtype), "v": np.zeros(n_par, dtype), "t": 0}
    losses = []
    out_schema = "n long, losses array<double>, steps long, vec array<double>"
    # Shards are dealt out evenly by their number, so that every core trains before any task gets many.
    # They are kept for all rounds; a lost executor recomputes them from the checkpoint, one shuffle away.
    n_shards = int(shards.agg(F.max("shard")).first()[0]) + 1
    cores = spark.sparkContext.defaultParallelism
    tasks = min(n_shards, cores * math.ceil(n_shards / (cores * SIDE_BY_SIDE)))
    spread = shards.repartitionById(tasks, F.pmod("shard", F.lit(tasks)).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    done = 0
    while done < epochs:
        local = min(sync_every, epochs - done)
        bc = spark.sparkContext.broadcast(state)

        def run(batches):
            L.limit_blas_threads(1)
            held = list(batches)
            if not held:
                return
            st = bc.value
            by_length = {}  # shards train side by side if they are equally long; all but the last are
            for _, shard in pd.concat(held).sort_values(["shard", "_i"]).groupby("shard"):
                by_length.setdefault(len(shard), []).append(shard)
            for n, group in by_length.items():
                rows = pd.concat(group)
                x = np.stack(rows["xf"].to_numpy()).astype(dtype).reshape(len(group), n, n_steps, n_features)
                y = rows["y"].to_numpy(dtype=dtype).reshape(len(group), n)
                w, m, v = (np.repeat(st[k][None], len(group), axis=0) for k in ("w", "m", "v"))
                totals = L.train_side_by_side(w, m, v, st["t"], x, y, units, local, batch_size, lr, clip_norm)
                steps = math.ceil(n / batch_size) * local
                vec = np.concatenate([a.sum(axis=0, dtype=np.float64) for a in (w, m, v)]) * n
                yield pd.DataFrame({"n": [len(rows)], "losses": [totals.sum(axis=0)], "steps": [steps * len(rows)],
                                    "vec": [vec]})

        parts = spread.mapInPandas(run, out_schema)
        # Sum the tasks' weighted vectors on the executors, as a tree, so the
        # driver receives one model-sized vector however many shards there are.
        zero = (0, np.zeros(local), 0, np.zeros(3 * n_par))
        n, loss_sum, step_sum, vec = parts.rdd.map(
            lambda r: (r.n, np.asarray(r.losses), r.steps, np.asarray(r.vec))
        ).treeAggregate(zero, lambda a, b: _add(a, b), lambda a, b: _add(a, b), depth=2)
        bc.unpersist()
        vec = (vec / max(n, 1)).astype(dtype)
        state = {"w": vec[:n_par], "m": vec[n_par:2 * n_par], "v": vec[2 * n_par:],
                 "t": state["t"] + int(round(step_sum / max(n, 1)))}
        losses += [float(v) / max(n, 1) for v in loss_sum]
        done += local
    spread.unpersist()
    return L.unpack(state["w"], shape_map), losses


def _add(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3] + b[3]
