"""Exact dedup with an index of live digests that can grow and shrink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.cuckoo import LiveIndex


def digest_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One reference per row: the SHA-256 digest of the whole text (null counts as empty)."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return (docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"))
            .withColumn("key", F.xxhash64("digest")))


def copy_groups(index: LiveIndex) -> DataFrame:
    """Digests with more than one live row: ``digest``, ``keep_id`` (largest id), ``group_size``.

    The filters name the digests to look at; their full digests decide.
    """
    return (index.repeated().groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1"))


def exact_duplicates(index: LiveIndex) -> DataFrame:
    """Every live row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal only if identical to the byte; of equal texts the row with the largest
    id stays. Texts that the filters never saw twice pass by the join's small side.
    Null and empty texts form one group. Rows that repeat an id and a text both count in
    the group; both are marked kept if theirs is the largest id. A null id stays only
    if no equal text has an id. An empty table gives an empty result.
    """
    groups = copy_groups(index)
    rows = index.references.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select("doc_id", keep.alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))
