"""From raw documents to a tokenized training mix, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps. ``run`` writes every
stage's result as Parquet in the shared checkpoint folder and reads it for the next, so a
lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import byte_bpe, language_id, line_dedup, mixing, near_dedup
from tradelens.llm.common import put_back, set_aside
from tradelens.llm.cuckoo import LiveIndex
from tradelens.llm.jobs import vocabulary_path
from tradelens.session import run_dir
from tradelens.sources.tables import read_table

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages; label those that had no label.

    Texts that are null, empty or without letters are in no language. Without any labelled
    text there is no language to tell, and every document stays. Repeated rows stay or go together.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs
    found = language_id.identify_languages(set_aside(docs, *DOCUMENT), model)
    return put_back(found.filter(~F.col("rejected")).withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds too.

    Null texts become empty. Rows that repeat an id count as one document; rows without one stay as they are.
    """
    index = LiveIndex.build(line_dedup.line_references(docs))
    return put_back(with_length(line_dedup.drop_shared_lines(set_aside(docs, *DOCUMENT), index)), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    groups = near_dedup.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take whole documents from each source by its weight; one taken twice comes as two rows.

    Texts without words give nothing. Documents without a source are a source of their own.
    """
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, which now is what decoding the ids gives back.

    Null texts become empty and have no tokens. Columns named token_ids or n_tokens are replaced.
    """
    docs = docs.drop("token_ids", "n_tokens")
    return (byte_bpe.encode_texts(docs, vocabulary_path(), decoded=True)
            .select(*docs.columns, F.size("token_ids").alias("n_tokens"), "token_ids"))


STAGES = [
    ("language", known_language),
    ("lines", unshared_lines),
    ("near duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
