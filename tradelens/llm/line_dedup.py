"""Reversible removal of lines that many documents share.

Each document refers to the keys of its lines. The index of references can take in
documents and give them up again; a line comes back where it was dropped once the
document that kept it is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import hash128
from tradelens.llm.cuckoo import LiveIndex

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_length: int = 10) -> DataFrame:
    """One reference per document and distinct line key of at least ``min_length`` characters.

    ``key`` and ``key2`` are two 64-bit hashes of the line key.
    """
    keys = F.array_distinct(F.filter(F.transform(text_lines(F.col(text_col)), line_key),
                                     lambda k: F.char_length(k) >= min_length))
    first, second = hash128(F.col("line"))
    return (docs.select(F.col(id_col).alias("doc_id"), F.explode(keys).alias("line"))
            .select("doc_id", first.alias("key"), second.alias("key2")))


def shared_lines(index: LiveIndex) -> DataFrame:
    """Line keys that several live documents hold: ``key``, ``key2``, ``keep_id`` (smallest id)."""
    return (index.repeated().groupBy("key", "key2")
            .agg(F.min("doc_id").alias("keep_id"), F.max("doc_id").alias("last_id"))
            .filter("keep_id < last_id").drop("last_id"))


def drop_shared_lines(docs: DataFrame, index: LiveIndex, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = 10) -> DataFrame:
    """``docs`` with shared lines dropped from ``text``, and ``n_lines`` and ``n_dropped``.

    All lines with a shared key go, except in the live document with the smallest id
    that holds the key. Other lines stay as they were, joined by line feeds. A null or
    empty text has one empty line and stays empty (null becomes empty). Rows that
    repeat an id count as one document. Rows without an id keep all lines. An empty
    table gives an empty result.
    """
    drops = (index.repeated().join(shared_lines(index), ["key", "key2"])
             .filter("doc_id > keep_id")
             .groupBy("doc_id").agg(F.collect_set(F.struct("key", "key2")).alias("_drops"))
             .withColumnRenamed("doc_id", "_id"))

    def stays(line: Column) -> Column:
        key = line_key(line)
        first, second = hash128(key)
        listed = F.array_contains("_drops", F.struct(first.alias("key"), second.alias("key2")))
        return (F.char_length(key) < min_length) | ~listed

    lines = text_lines(F.col(text_col))
    kept = F.when(F.col("_drops").isNull(), lines).otherwise(F.filter(lines, stays))
    return (docs.drop("n_lines", "n_dropped").join(drops, F.col(id_col) == F.col("_id"), "left")
            .withColumn("_kept", kept)
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn(text_col, F.array_join("_kept", "\n"))
            .drop("_id", "_drops", "_kept"))
