"""A Merkle manifest of a dataset: one hash tree per source, and one over the sources.

A leaf's place is the number of smaller ids in its source. It comes from bitmaps: each 64 ids
are one word with a bit for every id present, and a directory holds how many bits lie
before each word. A document then finds its place by counting bits, without a sort of the
documents. Rows that share a parent are gathered by key into an array of at most 16 slots and hashed,
level by level. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.common import materialize
from tradelens.operators.series import global_index

FAN_OUT = 16
NO_ID = -(1 << 58)  # words below any id's, for rows without one


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row as 32 bytes. Each field is ``-`` if null, else its UTF-8 length, a colon and its text."""
    text = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joined_digest(digests: Column) -> Column:
    """SHA-256 of an array of digests, written as hex one after the other."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, hex_text), ""), 256))


def rank_in_group(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``index``, from 0 in ascending doc_id within ``key``, and ``total``, the key's rows.

    Rows without an id come first, rows that share one follow each other; both are ordered by their leaf.
    Only such rows are sorted, in their own word; exact copies of one row stay in one task.
    """
    nameless = F.lit(NO_ID) + F.conv(F.hex(F.substring("leaf", 1, 2)), 16, 10).cast("long")
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), nameless))
    words = leaves.groupBy("key", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, coalesce(cast(pmod(doc_id, 64) AS int), 0))")).alias("bits"),
        F.count("*").alias("rows")).withColumn("block", F.shiftright("word", 9))
    words = materialize(words)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (words.groupBy("key", "block").agg(F.sum("rows").alias("in_block"))
              .withColumn("block_start", F.coalesce(F.sum("in_block").over(before("key").orderBy("block")), F.lit(0)))
              .withColumn("total", F.sum("in_block").over(Window.partitionBy("key"))).drop("in_block"))
    directory = (words.withColumn("start", F.coalesce(F.sum("rows").over(before("key", "block").orderBy("word")), F.lit(0)))
                 .join(blocks, ["key", "block"])
                 .select("key", "word", "bits", "total", (F.col("start") + F.col("block_start")).alias("start"),
                         (F.col("rows") == F.bit_count("bits")).alias("plain")))
    placed = leaves.join(directory, ["key", "word"])
    lower = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, cast(pmod(doc_id, 64) AS int))")))
    ranked = placed.filter("plain").withColumn("index", F.col("start") + F.coalesce(lower, F.lit(0)))
    if not words.filter(F.col("rows") != F.bit_count("bits")).isEmpty():
        own = Window.partitionBy("key", "word").orderBy("doc_id", "leaf")
        ranked = ranked.unionByName(placed.filter(~F.col("plain"))
                                    .withColumn("index", F.col("start") + F.row_number().over(own) - 1))
    return ranked.drop("word", "bits", "start", "plain")


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of 16 nodes until each key has one; returns the levels, lowest first, and the tops.

    ``nodes`` hold key, index, total, digest and ``item``, which the lowest runs keep. A level
    holds runs: key, index, digest and their members in slot order.
    """
    levels, tops = [], nodes.filter("total = 1").select("key", "digest")
    while not (rest := nodes.filter("total > 1")).isEmpty():
        members = F.array_sort(F.collect_list(F.struct(F.pmod("index", F.lit(FAN_OUT)).alias("slot"), "digest", "item")))
        runs = (rest.groupBy("key", F.expr(f"index div {FAN_OUT}").alias("run"))
                .agg(members.alias("members"), F.first("total").alias("total"))
                .select("key", F.col("run").alias("index"), F.ceil(F.col("total") / FAN_OUT).alias("total"), "members",
                        joined_digest(F.transform("members", lambda m: m["digest"])).alias("digest")))
        levels.append(materialize(runs))
        nodes = levels[-1].select("key", "index", "total", "digest", F.lit(None).cast("string").alias("item"))
        tops = tops.unionByName(nodes.filter("total = 1").select("key", "digest"))
    return levels, tops


def siblings(path: Column) -> Column:
    """``path`` with this run's other members put before it, as the hex text left and right of the slot."""
    side = lambda keep: F.array_join(F.transform(F.filter("members", keep), lambda m: hex_text(m["digest"])), "")
    step = F.struct(side(lambda m: m["slot"] < F.col("member.slot")).alias("left"),
                    side(lambda m: m["slot"] > F.col("member.slot")).alias("right"))
    return F.concat(F.array(step), path)


def paths_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """key, index, item and path of every node below the tops.

    ``tops`` hold each key's path above its own tree. Keys reach their top at different levels.
    """
    known = None
    for level in reversed(levels):
        above = level.filter("total = 1").join(tops, "key")
        if known is not None:
            above = above.unionByName(level.filter("total > 1").join(known.drop("item"), ["key", "index"]))
        known = (above.withColumn("member", F.explode("members"))
                 .select("key", (F.col("index") * FAN_OUT + F.col("member.slot")).alias("index"),
                         F.col("member.item").alias("item"), siblings(F.col("path")).alias("path")))
    return known


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Hash trees over ``leaves``, with a proof for each leaf and a check of the digest found later.

    ``leaves`` hold doc_id, source, leaf (a row's digest) and found (its digest in the copy to verify, null if
    untouched). Returns one row per leaf: doc_id, source, leaf, subroot, root, proof_sha256 (of all siblings up
    to the root), folded_root (from the found digest and the siblings) and verified. Digests are hex text.

    A null source is a source of its own and comes first. Rows without an id, with a shared id and
    exact copies are leaves of their own. An empty table gives no rows.
    """
    item = F.struct("doc_id", "source", "leaf", "found")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts as the source does, null first
    ranked = rank_in_group(materialize(leaves.select("doc_id", "source", "leaf", "found", key.alias("key"))))
    nodes = materialize(ranked.select("key", "index", "total", F.col("leaf").alias("digest"), item.alias("item")))
    levels, subroots = build_levels(nodes)
    subroots = materialize(subroots)
    tree = (global_index(subroots, ["key"]).withColumn("total", F.lit(subroots.count()))
            .select(F.lit("").alias("key"), "index", "total", "digest", F.col("key").alias("item")))
    upper, root = build_levels(tree)
    no_path = F.expr("CAST(array() AS array<struct<left:string,right:string>>)")
    top = root.first()
    if upper:
        placed = paths_down(upper, root.select("key", no_path.alias("path"))).select(F.col("item").alias("key"), "path")
    else:  # one source: its subroot is the root
        placed = subroots.select("key", no_path.alias("path"))
    tops = materialize(placed.join(subroots.withColumnRenamed("digest", "subroot"), "key"))
    proofs = nodes.filter("total = 1").join(tops, "key").select("key", "item", "path")
    if levels:
        proofs = proofs.unionByName(paths_down(levels, tops.select("key", "path")).drop("index"))
    digest = hex_text(F.coalesce("item.found", "item.leaf"))
    folded = F.aggregate("path", digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (proofs.join(tops.drop("path"), "key")
            .select("item.doc_id", "item.source", hex_text(F.col("item.leaf")).alias("leaf"),
                    hex_text(F.col("subroot")).alias("subroot"), F.lit(top.digest.hex() if top else None).alias("root"),
                    F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
