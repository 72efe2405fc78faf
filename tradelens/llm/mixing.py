"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis, 2006). Sorted by key within its source, documents are
taken until the source's word budget is spent. A budget above the source's own
size is met with complete passes over the source first; only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.common import WORD, materialize, put_back, set_aside, small_side

SLICES = 4096


def word_quality(text: Column, words: Column) -> Column:
    """Sampling weight of a document: 1, or 0.25 where words average under 3 or over 12 characters."""
    mean_length = F.length(text) / F.greatest(words, F.lit(1))
    return F.when(mean_length.between(3, 13), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Word target of each source: its weight's share of all words, at most ``max_epochs`` times its size.

    ``sizes`` has one row per source (source, source_size). Sources in code point
    order, null last, take ``weights`` in turn. What a capped source can't use is
    shared among the others by weight. Sorted by size over weight, the capped sources
    come first, so one pass of running sums finds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * max_epochs
    return (sizes
            .withColumn("weight", F.get(pattern, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("spent", F.coalesce(F.sum(cap).over(before), F.lit(0)))
            .withColumn("rate", (F.col("total") - F.col("spent")) / F.sum("weight").over(onward))
            .withColumn("capped", cap <= F.col("rate") * F.col("weight"))
            .withColumn("open_rate", F.max(F.when(~F.col("capped"), F.col("rate"))).over(everything))
            .withColumn("target", F.when(F.col("capped"), cap.cast("double"))
                        .otherwise(F.least(cap, F.col("weight") * F.col("open_rate"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``taken`` is a whole number of passes times the document's size, plus the size
    again if its key falls within the rest of the budget. The one document at the
    edge gives only the words still missing, so a source's sum is its target
    to the word. Keys are hashes of the id, so a rerun takes the same words.

    Documents without words (null or blank text) have size 0 and give nothing. A null
    source is a source of its own. Repeated rows count as documents of their own. Own
    columns of ``docs`` named like an added one are replaced.

    A source isn't sorted whole: rows fall into slices of the key, and only the
    slice in which the budget runs out is sorted.
    """
    columns, docs = docs.columns, set_aside(docs, id_col, text_col, source_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 1) / F.lit(float(2 ** 53))
    sized = (docs.withColumn("size", F.regexp_count(text, F.lit(WORD)).cast("long"))
             .withColumn("_key", -F.log(draw) / word_quality(text, F.col("size")))
             .withColumn("_slice", F.floor(SLICES * (1 - F.exp(-F.col("_key"))))))
    source = F.col(source_col).alias("source")
    slices = sized.groupBy(source, "_slice").agg(F.sum("size").alias("slice_size"))
    slices = materialize(slices)
    plan = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                          weights, max_epochs)
    plan = (plan.withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
            .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))
    so_far = Window.partitionBy("source").orderBy("_slice")
    edge = (slices.join(plan, slices["source"].eqNullSafe(plan["source"])).drop(plan["source"])
            .withColumn("through", F.sum("slice_size").over(so_far))
            .groupBy("source", "source_size", "target", "passes", "rest")
            .agg(F.min(F.when(F.col("through") > F.col("rest"), F.col("_slice"))).alias("edge"),
                 F.coalesce(F.max(F.when(F.col("through") <= F.col("rest"), F.col("through"))),
                            F.lit(0)).alias("before_edge")))
    edge = small_side(materialize(edge.withColumnRenamed("source", "_source")))
    placed = sized.join(edge, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.col("edge").isNull() | (F.col("_slice") < F.col("edge"))
    at_edge = F.col("_slice").eqNullSafe(F.col("edge"))
    order = Window.partitionBy(source_col).orderBy("_key", id_col, "size")
    cut = (placed.filter(at_edge)
           .withColumn("_left", F.col("rest") - F.col("before_edge") + F.col("size")
                       - F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_part", F.greatest(F.lit(0), F.least("size", "_left"))).drop("_left"))
    rest = placed.filter(~at_edge).withColumn("_part", F.when(whole, F.col("size")).otherwise(0))
    taken = (F.col("passes") * F.col("size") + F.col("_part")).cast("long")
    return put_back(cut.unionByName(rest).withColumn("taken", taken), columns, "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each pass over a document.

    Documents stay whole. The one at the edge of a source's budget, of which ``mix_sources`` takes
    a part, is kept or left out, whichever comes nearer to the budget.
    """
    columns = docs.columns
    mixed = mix_sources(set_aside(docs, id_col, text_col, source_col), id_col=id_col, text_col=text_col,
                        source_col=source_col, **options).filter("size > 0")
    passes = F.round(F.col("taken") / F.col("size")).cast("int")
    return put_back(mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(1), passes))), columns)
