"""Histogram sort: shards of near-equal bytes, cut at exactly counted splitters.

Documents are ordered by a hash of their text, then by a hash of their id.
Rounds of byte counts below candidate boundaries narrow each splitter until the
bytes below it meet the tolerance; only then do rows move, once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.common import materialize, put_back, set_aside, small_side

TEXT_BITS, ID_BITS = 42, 20
PROBES = 64


def with_sort_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``sort_key``.

    The upper bits of the key come from the text, so equal texts are neighbours;
    the lower bits come from the id, so even a huge group of copies can be cut.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    of_text = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    of_id = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - ID_BITS)
    return docs.withColumns({
        "size": (F.octet_length(text) + 1).cast("long"),
        "text_crc32": F.crc32(text.cast("binary")),
        "sort_key": F.shiftleft(of_text, ID_BITS) + of_id,
    })


def bytes_below(keyed: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of the rows whose key is under each probe (probes ascending)."""
    probes = np.asarray(probes, dtype=np.int64)

    def count(batches):
        sums = np.zeros(len(probes) + 1, dtype=np.int64)
        for rows in batches:
            slots = np.searchsorted(probes, rows["sort_key"].to_numpy(), side="right")
            np.add.at(sums, slots, rows["size"].to_numpy())
        filled = np.flatnonzero(sums)
        yield pd.DataFrame({"slot": filled, "bytes": sums[filled]})

    counted = (keyed.select("sort_key", "size").mapInPandas(count, "slot long, bytes long")
               .groupBy("slot").agg(F.sum("bytes").alias("bytes")).collect())
    per_slot = np.zeros(len(probes) + 1, dtype=np.int64)
    for row in counted:
        per_slot[row["slot"]] = row["bytes"]
    return np.cumsum(per_slot)[:-1]


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = 0.005) -> tuple[list[int], int]:
    """Keys that cut the rows into ``shards`` ranges of near-equal bytes, and the rounds it took.

    Each round spreads probes evenly between the closest known keys around every
    open target. A splitter is settled when the bytes below it are within
    ``tolerance`` of a shard's share, or when no key is left between its bounds;
    the closer bound then wins. A boundary between two texts is preferred
    to one inside a group of copies whenever it meets the tolerance.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    top = 1 << (TEXT_BITS + ID_BITS)
    share = total / shards
    low = {i: (0, 0) for i in range(1, shards)}
    high = {i: (top, total) for i in range(1, shards)}
    settled: dict[int, int] = {}
    rounds = 0
    while len(settled) < shards - 1:
        wanted: set[int] = set()
        for i in low.keys() - settled.keys():
            a, b = low[i][0], high[i][0]
            if b - a > 1 << ID_BITS:
                a, b, step = a >> ID_BITS, b >> ID_BITS, 1 << ID_BITS
            else:
                step = 1
            wanted.update(step * (a + (b - a) * j // PROBES) for j in range(1, PROBES))
        probes = np.array(sorted(wanted), dtype=np.int64)
        below = bytes_below(keyed, probes)
        rounds += 1
        for i in low.keys() - settled.keys():
            target = share * i
            at = int(np.searchsorted(below, target, side="left"))
            if at > 0 and probes[at - 1] > low[i][0]:
                low[i] = (int(probes[at - 1]), int(below[at - 1]))
            if at < len(probes) and probes[at] < high[i][0]:
                high[i] = (int(probes[at]), int(below[at]))
            key, under = min(low[i], high[i], key=lambda bound: abs(bound[1] - target))
            if abs(under - target) <= tolerance * share or high[i][0] - low[i][0] <= 1 \
                    or low[i][1] == high[i][1]:
                settled[i] = key
    return [settled[i] for i in range(1, shards)], rounds


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  tolerance: float = 0.005, columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``text_crc32``, ``shard`` (0 to shards - 1) and ``slot``.

    The shards hold near-equal bytes. Slots count from 0 without a gap in each shard.
    Equal texts share a shard unless their group alone breaks the tolerance.
    A null text has size 1, a null id sorts like any other value, repeated rows each
    get a slot, an empty table gives an empty result. Own columns of ``docs``
    named like an added one are replaced. ``columns`` names the columns of ``docs`` to
    carry through the exchange, all by default.
    """
    columns = docs.columns if columns is None else columns
    docs = set_aside(docs.select(*dict.fromkeys([id_col, text_col, *columns])), id_col, text_col)
    keyed = with_sort_key(docs, id_col, text_col)
    counted = materialize(keyed.select("sort_key", "size"))
    splitters, _ = find_splitters(counted, shards, tolerance)
    shard = sum((F.when(F.col("sort_key") >= s, 1).otherwise(0) for s in splitters), F.lit(0))
    carried = [c for c in docs.columns if c != text_col or text_col in columns]
    sharded = keyed.select(*carried, "size", "text_crc32", "sort_key", shard.cast("int").alias("shard"))
    return put_back(number_slots(sharded, id_col), columns, "size", "text_crc32", "shard", "slot")


def number_slots(sharded: DataFrame, id_col: str) -> DataFrame:
    """Order the rows by shard and key in one range exchange and number them in each shard.

    Rows are numbered inside each sorted partition; the partitions' row counts,
    one small row each, give the offset that makes a shard's numbers run on.
    """
    placed = materialize(sharded.repartitionByRange("shard", "sort_key", id_col)
                         .sortWithinPartitions("shard", "sort_key", id_col)
                         .withColumn("order", F.monotonically_increasing_id()))
    part = F.shiftright("order", 33)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        placed.groupBy("shard", part.alias("part"))
        .agg(F.count("*").alias("rows"), F.min("order").alias("first"))
        .withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .select("shard", "part", "first", "offset"))
    return (placed.withColumn("part", part).join(small_side(starts), ["shard", "part"])
            .withColumn("slot", F.col("order") - F.col("first") + F.col("offset"))
            .drop("part", "first", "offset", "order", "sort_key"))
