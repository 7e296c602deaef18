"""Stages of the corpus pipeline: each takes the documents that the stage before has kept.

A stage is called with the session, the documents and the folder of tables.  It returns the rows that
go on, with the columns of the documents; the last stage adds token ids.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from keelson.llm.queries import BPE_FILE, tokenizer_path
from keelson.session import work_dir
from keelson.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones among them, does not reject."""
    work_dir(spark)
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return docs.where(toxicity.severity(docs, F.col("text"), model) < model.reject_from)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    work_dir(spark)
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: 80 % of their five-word shingles are shared."""
    work_dir(spark)
    classes = near_dedup.near_duplicates(docs)
    # Documents may have columns of any name, so the ids to drop get one that they do not use.
    name = "dropped" + "_" * max(map(len, docs.columns))
    dropped = classes.where("component_id != id").select(F.col("id").alias(name))
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, each as often as the mix of sources takes it."""
    work_dir(spark)
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    codec = bpe.BytePairCodec(spark, tokenizer_path(BPE_FILE))
    coded = docs.select("doc_id", "source", "text", codec.round_trip(F.col("text")).alias("coded"))
    exact = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "coded.ids",
                        bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
                        exact.alias("decodes_exactly"))
