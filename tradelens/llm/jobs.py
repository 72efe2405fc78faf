"""Jobs that apply the operators to the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (bloom_slices, byte_bpe, cover_tree, disclosure, exact_dedup, language_id, line_dedup,
                           merkle, mixing, near_dedup, sharding, token_planes, toxicity)
from tradelens.llm.common import id_remainder, materialize
from tradelens.llm.cuckoo import LiveIndex
from tradelens.session import run_dir
from tradelens.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", *columns)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder, "text", "lang").withColumn("held_out", id_remainder("doc_id", 5) == 0)
    model = language_id.train_language_model(docs.filter(~F.col("held_out")))
    return (language_id.identify_languages(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the words that disclose it, as counts and spans."""
    found = disclosure.find_disclosures(documents(spark, folder, "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in disclosure.KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because one with a smaller id holds them too."""
    docs = documents(spark, folder, "text")
    kept = line_dedup.drop_shared_lines(docs, LiveIndex.build(line_dedup.line_references(docs)))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return cover_tree.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 5, 2, 1 in turn."""
    return (mixing.mix_sources(documents(spark, folder, "text", "source"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder, "text").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").filter(id_remainder("doc_id", 3) != 1)
    model = toxicity.train_toxicity_model(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_dedup.near_duplicate_groups(documents(spark, folder, "text"), percent=85)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with near-equal bytes."""
    sharded = sharding.assign_shards(documents(spark, folder, "text"), shards=16, columns=["doc_id"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(LiveIndex.build(exact_dedup.digest_references(documents(spark, folder, "text"))))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoding."""
    return byte_bpe.token_digests(documents(spark, folder, "text"), vocabulary_path())


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in token files written in the order of ids and read back."""
    path = run_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ordered = token_planes.in_id_order(documents(spark, folder, "text"))
    token_planes.write_tokens(token_planes.encode_documents(ordered, tokenizer), path)
    return token_planes.read_tokens(spark, path, "doc_id", "start", "n_tokens", "ids_crc32")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in a manifest of the table, checked against a copy.

    In the copy, the text of one document in five is in lower case.
    """
    docs = documents(spark, folder, "source", "lang", "n_chars", "text")
    digest = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = digest(F.translate("text", ascii_uppercase, ascii_lowercase))
    return merkle.merkle_proofs(docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                                            F.when(id_remainder("doc_id", 5) == 0, changed).alias("found")))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    docs = documents(spark, folder, "text")
    index = materialize(bloom_slices.build_index(docs))
    return bloom_slices.search_documents(docs, index, read_table(spark, folder, "benchmark"), k=10)
