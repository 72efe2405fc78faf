"""Cuckoo filters with reference counts, one per shard of a key space.

A filter holds a 32-bit fingerprint for each key in one of two buckets
(Fan et al., 2014). Beside it stands the number of references added, so keys
with the same fingerprint and buckets share a slot safely and any reference can be
taken out again. A filter may call an absent key present, never the reverse; callers
verify what it reports against exact tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import materialize

SALTS = 16
SLOTS = 4
LOAD = 0.8
KEYS_PER_SHARD = 250_000
FILTER_SCHEMA = "shard int, marks binary, counts binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Overflow(Exception):
    """The filter has no room left; build a larger one from the stored keys."""


class CuckooFilter:
    def __init__(self, keys: int):
        buckets = 1 << max(3, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * LOAD)))))
        self.marks = np.zeros((buckets, SLOTS), dtype=np.uint32)
        self.counts = np.zeros((buckets, SLOTS), dtype=np.int64)

    @classmethod
    def load(cls, marks: bytes, counts: bytes) -> "CuckooFilter":
        out = cls(0)
        out.marks = np.frombuffer(marks, dtype=np.uint32).reshape(-1, SLOTS).copy()
        out.counts = np.frombuffer(counts, dtype=np.int64).reshape(-1, SLOTS).copy()
        return out

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark).astype(np.int64) & (len(self.marks) - 1))

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys)
        mark = (h >> np.uint64(32)).astype(np.uint32)
        mark[mark == 0] = 1
        first = h.astype(np.int64) & (len(self.marks) - 1)
        return np.minimum(first, self._other(first, mark)), mark

    def _find(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """Flat position of each mark, -1 where it is absent."""
        at = np.full(len(mark), -1, dtype=np.int64)
        for where in (bucket, self._other(bucket, mark)):
            match = self.marks[where] == mark[:, None]
            found = match.any(axis=1)
            at[found] = where[found] * SLOTS + match[found].argmax(axis=1)
        return at

    def contains(self, keys: np.ndarray) -> np.ndarray:
        return self._find(*self._place(keys)) >= 0

    def shared(self, keys: np.ndarray) -> np.ndarray:
        """True where a key has more than one reference."""
        at = self._find(*self._place(keys))
        return (at >= 0) & (self.counts.reshape(-1)[at] > 1)

    def add(self, keys: np.ndarray, refs: np.ndarray) -> np.ndarray:
        """Add ``refs`` references per key; True where the key, or one like it, now has several."""
        bucket, mark = self._place(keys)
        _, first, which = np.unique(bucket.astype(np.uint64) << np.uint64(32) | mark,
                                    return_index=True, return_inverse=True)
        n = np.bincount(which, refs, len(first)).astype(np.int64)
        at = self._find(bucket[first], mark[first])
        known = at >= 0
        self.counts.reshape(-1)[at[known]] += n[known]
        self._insert(bucket[first][~known], mark[first][~known], n[~known])
        return (known | (n > 1))[which]

    def remove(self, keys: np.ndarray, refs: np.ndarray) -> None:
        """Take out ``refs`` references per key; a slot is free once its last reference goes."""
        at = self._find(*self._place(keys))
        refs, at = refs[at >= 0], at[at >= 0]
        np.subtract.at(self.counts.reshape(-1), at, refs)
        self.marks.reshape(-1)[at[self.counts.reshape(-1)[at] <= 0]] = 0

    def _insert(self, bucket: np.ndarray, mark: np.ndarray, n: np.ndarray) -> None:
        random = np.random.default_rng(len(mark))
        for _ in range(2000):
            if not len(mark):
                return
            _, turn = np.unique(bucket, return_index=True)  # one newcomer per bucket and step
            where, rows = bucket[turn], self.marks[bucket[turn]]
            free = rows == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(turn)))
            out_mark, out_n = self.marks[where, slot], self.counts[where, slot]
            self.marks[where, slot], self.counts[where, slot] = mark[turn], n[turn]
            waits = np.ones(len(mark), dtype=bool)
            waits[turn] = False
            moved = out_mark != 0
            bucket = np.concatenate([bucket[waits], self._other(where[moved], out_mark[moved])])
            mark = np.concatenate([mark[waits], out_mark[moved]])
            n = np.concatenate([n[waits], out_n[moved]])
        raise Overflow


def filled_filter(keys: np.ndarray, refs: np.ndarray) -> CuckooFilter:
    """A filter large enough for the keys, doubled until they all fit."""
    size = len(keys)
    while True:
        fresh = CuckooFilter(size)
        try:
            fresh.add(keys, refs)
            return fresh
        except Overflow:
            size = max(1, size * 2)


@dataclass
class LiveIndex:
    """References from documents to keys, with filters that tell which keys may be shared.

    ``references`` is the exact table: one row per document and key, with ``key`` (64 bits),
    ``doc_id`` and whatever columns verify the content. ``shared`` lists the keys that a filter
    reported with more than one reference; it may hold a few keys too many, never too few.
    """

    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, references: DataFrame) -> "LiveIndex":
        """Index all references; there is about one filter for each KEYS_PER_SHARD of them."""
        spark, references = references.sparkSession, materialize(references)
        shards = max(1, -(-references.count() // KEYS_PER_SHARD))
        empty = cls(references.limit(0), spark.createDataFrame([], "key long"),
                    spark.createDataFrame([], FILTER_SCHEMA), shards)
        return empty._extend(references)

    def add(self, references: DataFrame) -> "LiveIndex":
        return self._extend(materialize(references))

    def _extend(self, new: DataFrame) -> "LiveIndex":
        out = materialize(self._by_shard(self._counted(new), self._counted(self.references))
                          .applyInPandas(_add_references, f"key long, {FILTER_SCHEMA}"))
        untouched = self.filters.join(out.select("shard").distinct(), "shard", "left_anti")
        return LiveIndex(self.references.unionByName(new),
                         self.shared.unionByName(out.filter("marks IS NULL").select("key")).distinct(),
                         out.filter("marks IS NOT NULL").drop("key").unionByName(untouched), self.shards)

    def remove(self, doc_ids: DataFrame) -> "LiveIndex":
        """The index without the documents in ``doc_ids`` (column doc_id)."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi")
        kept = self.references.join(doc_ids, "doc_id", "left_anti")
        filters = materialize(self._by_shard(self._counted(gone), self._counted(self.references.limit(0)))
                              .applyInPandas(_remove_references, FILTER_SCHEMA))
        return LiveIndex(materialize(kept), self.shared, filters, self.shards)

    def repeated(self) -> DataFrame:
        """The references whose key may have several, for an exact check of their content."""
        return self.references.join(self.shared, "key", "left_semi")

    def _counted(self, references: DataFrame) -> DataFrame:
        """References per key and salt, so that a key of very many documents comes as a few rows."""
        return (references.groupBy("key", F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"))
                .agg(F.count("*").alias("refs"))
                .select(F.pmod(F.shiftright("key", 7), F.lit(self.shards)).cast("int").alias("shard"),
                        "key", "refs"))

    def _by_shard(self, changes: DataFrame, stored: DataFrame):
        nothing = {"key": F.lit(None).cast("long"), "refs": F.lit(None).cast("long")}
        state = (stored.withColumns({"marks": F.lit(None).cast("binary"), "counts": F.lit(None).cast("binary")})
                 .unionByName(self.filters.withColumns(nothing)))
        changes = changes.toDF(*changes.columns)  # new columns, as both sides may come from one table
        return changes.groupBy("shard").cogroup(state.groupBy("shard"))


def _split(state: pd.DataFrame) -> tuple[CuckooFilter | None, np.ndarray, np.ndarray]:
    """The filter of a shard, if it has one, and its stored keys with their references."""
    row, stored = state[state["marks"].notna()], state[state["marks"].isna()]
    loaded = CuckooFilter.load(row["marks"].iloc[0], row["counts"].iloc[0]) if len(row) else None
    return loaded, stored["key"].to_numpy(dtype=np.int64), stored["refs"].to_numpy(dtype=np.int64)


def _add_references(group, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    if not len(changes):
        return pd.DataFrame({"key": [], "shard": [], "marks": [], "counts": []})
    current, stored, stored_refs = _split(state)
    keys, refs = changes["key"].to_numpy(), changes["refs"].to_numpy()
    try:
        current = current or CuckooFilter(len(keys))
        seen = current.add(keys, refs)
    except Overflow:  # resize: all stored keys and the new ones go into a larger filter
        everything, counts = np.concatenate([stored, keys]), np.concatenate([stored_refs, refs])
        current = filled_filter(everything, counts)
        seen = current.shared(keys)
    hits = np.unique(keys[seen])
    return pd.DataFrame({"key": pd.array([*hits, None], dtype="Int64"), "shard": group[0],
                         "marks": [None] * len(hits) + [current.marks.tobytes()],
                         "counts": [None] * len(hits) + [current.counts.tobytes()]})


def _remove_references(group, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    current, _, _ = _split(state)
    if current is None:
        return pd.DataFrame({"shard": [], "marks": [], "counts": []})
    if len(changes):
        current.remove(changes["key"].to_numpy(), changes["refs"].to_numpy())
    return pd.DataFrame({"shard": [state["shard"].iloc[0]], "marks": [current.marks.tobytes()],
                         "counts": [current.counts.tobytes()]})
