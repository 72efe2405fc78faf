"""Near-duplicate groups: SuperMinHash, banding, exact checks and union-find."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import materialize
from tradelens.llm.components import link_components
from tradelens.llm.superminhash import band_hashes, shingles, superminhash

PRINTS = "doc_id long, n_shingles long, node binary, bands array<long>"
RARE = 16


def set_name(found: np.ndarray) -> bytes | None:
    """A 128-bit name of a shingle set; an empty one has none."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int, bands: int, rows: int) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit name of the set and its band hashes."""
    def run(batches):
        for batch in batches:
            sizes, nodes, hashes = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                nodes.append(set_name(found))
                hashes.append(band_hashes(superminhash(found, bands * rows), bands) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(hashes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, PRINTS)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """The whole shingle set of each row's ``text`` under its name: node, items."""
    def run(batches):
        for batch in batches:
            found = [shingles(text.as_py(), width) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(one) for one in found], pa.binary()),
                 pa.array([one.view(np.int64) for one in found], pa.list_(pa.int64()))], ["node", "items"])

    return docs.select("text").mapInArrow(run, "node binary, items array<long>")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets meet the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("items").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b"))


def rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that at most ``RARE`` of the members' sets hold: rows (item, node, n, root)."""
    items = (sets.join(members.select("node", "n", "root").distinct(), "node")
             .select(F.explode("items").alias("item"), "node", "n", "root"))
    return items.join(items.groupBy("item").count().filter(F.col("count") <= RARE).select("item"), "item")


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether set ``a`` could miss as many shingles in a similar set ``b`` as it has rare ones.

    Of two similar sets, a lacks at most (100 |a| - percent |b|) / (100 + percent) in b. With more
    rare shingles than that, they share a rare one. Without any, this compares the sizes.
    """
    return F.col(f"{a}.rare") * (100 + percent) <= F.col(f"{a}.n") * 100 - F.col(f"{b}.n") * percent


def ordered_pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def linked_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Component (node, root) of every set with a similar one, without comparing all pairs.

    ``members`` has (bucket, node, n, company). In each round some members of a bucket are its
    pivots: all others not yet known to be in the pivot's component are compared with
    it on full sets, then the pivot leaves. A bucket whose members are all in one component
    is done. Each round takes 16 times as many pivots, so any bucket ends, and every
    pair of its members was compared, already connected or known to differ.

    Pivots are the members that meet most others over all their buckets. In a group of edited
    copies that is the text closest to all of them, so one round connects those near it. The
    others differ from it by shingles of their own. So the second round also compares all sets
    that share a rare shingle; pairs that would have to share one then need no other comparison.
    """
    spark = members.sparkSession
    links = spark.createDataFrame([], "a binary, b binary")
    roots = spark.createDataFrame([], "node binary, root binary")
    members = members.withColumn("root", F.col("node")).withColumn("rare", F.lit(0).cast("long"))
    salts = 1
    while True:
        open_buckets = (members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                        .filter("low < high").select("bucket"))
        members = materialize(members.join(open_buckets, "bucket", "left_semi"))
        if members.isEmpty():
            return roots
        sharing = None
        if salts == 16:
            items = materialize(rare_shingles(members, sets))
            sharing = ordered_pairs(items.alias("x").join(items.alias("y"), (
                F.col("x.item") == F.col("y.item")) & (F.col("x.node") < F.col("y.node"))
                & (F.col("x.root") != F.col("y.root"))))
            own = items.groupBy("node").agg(F.count("*").alias("rare"))
            members = materialize(members.drop("rare").join(own, "node", "left").fillna(0, ["rare"])
                                  .filter(F.col("rare") * 100 <= F.col("n") * (100 - percent)))
        salt = F.pmod(F.xxhash64(F.lit(salts), "node"), F.lit(salts))
        pivots = materialize(members.groupBy("bucket", salt.alias("salt"))
                             .agg(F.max(F.struct("company", "node", "n", "root", "rare")).alias("pivot"))
                             .select("bucket", "pivot.*"))
        pairs = ordered_pairs(members.alias("x").join(pivots.alias("y"), (
            F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
            & may_match("x", "y", percent) & may_match("y", "x", percent)))
        pairs = pairs if sharing is None else pairs.unionByName(sharing).distinct()
        links = links.unionByName(materialize(confirmed_links(pairs, sets, percent)))
        roots = link_components(links)
        members = (members.join(pivots.select("bucket", "node"), ["bucket", "node"], "left_anti").drop("root")
                   .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        salts *= 16


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          percent: int = 85, bands: int = 27, rows: int = 5) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` percent in common (intersection over union, on full sets); groups follow links
    of links. ``component_id`` is the smallest id in the group and ``kept`` marks that row.
    With 27 bands of 5 rows a pair at 85 percent is missed once in 7 million cases, one at
    80 percent once in 40,000.

    Texts with the same shingle set count once until the end, so thousands of copies cost
    one comparison. Documents without words (null, empty or blank) are linked with nothing. Rows
    that repeat an id and text are alike in every column. A null id is never the smallest
    unless the whole group has none. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, width, bands, rows))
    nodes = materialize(
        prints.filter("node IS NOT NULL").groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("held")).filter("held > 1")
    members = materialize(buckets.join(shared, "bucket"))
    company = members.groupBy("node").agg(F.sum("held").alias("company"))
    members = materialize(members.drop("held").join(company, "node"))
    examples = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "first_id")
    texts = docs.select(F.col(id_col).cast("long").alias("first_id"), F.col(text_col).alias("text"))
    # An id can be missing or stand for several texts, so the set's own name tells which rows are meant.
    texts = texts.join(examples, "first_id", "left_semi").unionByName(texts.filter("first_id IS NULL"))
    sets = materialize(shingle_sets(texts, width).join(examples, "node", "left_semi").dropDuplicates(["node"]))
    roots = linked_sets(members, sets, percent)
    groups = (nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_id"))
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(lowest, "root").select("node", "component_id")
    return (prints.drop("bands").join(named, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
