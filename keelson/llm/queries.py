"""Ready-made jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents.parquet`` or
``conversations.parquet``, and returns one row per document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (bpe, exact_dedup, line_dedup, lm_scoring, mixing, near_dedup, quality,
                         secret_scan, toxicity, vector_search)
from keelson.session import work_dir
from keelson.sources.tables import read_table

#: Byte-level BPE vocabulary in the folder that TOKENIZER_DIR names.
BPE_FILE = "byte_bpe_50k.json"

#: SentencePiece model with byte fallback, in the same folder.
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the document that stays of its equal texts, and how many rows share it."""
    work_dir(spark)
    docs = read_table(spark, root, "documents")
    rows = docs.select(F.col("doc_id").alias("id"),
                       exact_dedup.text_digest(F.col("text")).alias("digest")).checkpoint()
    return exact_dedup.find_copies(rows).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words that the mix takes."""
    work_dir(spark)
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                       mixing.shuffle_position(F.col("doc_id")).alias("position")).checkpoint()
    plan = mixing.plan_mix(rows, mixing.cyclic_weights(rows))
    return mixing.take(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of BPE tokens and digests of the ids and of the decoded text."""
    codec = bpe.BytePairCodec(spark, tokenizer_path(BPE_FILE))
    coded = read_table(spark, root, "documents").select(
        "doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: word and repetition counts, tokeniser fertility, and whether it is kept."""
    work_dir(spark)
    docs = read_table(spark, root, "documents")
    return quality.judge(docs, tokenizer_path(PIECE_FILE)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "lang", *quality.MEASURES)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its expected toxicity grade (0 to 2) and whether it is rejected as toxic."""
    work_dir(spark)
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return (docs.select("doc_id", toxicity.severity(docs, F.col("text"), model).alias("severity"))
            .withColumn("toxic", F.col("severity") >= model.reject_from))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each known format it holds, and where all secrets are."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    ratios = secret_scan.train_ratios(secret_scan.labelled_samples(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return secret_scan.find_secrets(docs, ratios).select(
        F.col("id").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in secret_scan.FORMATS],
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its class of near copies, which share 85 % of their three-word shingles."""
    work_dir(spark)
    found = near_dedup.near_duplicates(read_table(spark, root, "documents"), 3, 85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under a bigram model and under a unigram model."""
    work_dir(spark)
    return (lm_scoring.score_documents(read_table(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the lines that repeat an earlier line of the corpus, exactly or nearly."""
    work_dir(spark)
    return (line_dedup.repeated_lines(read_table(spark, root, "documents"))
            .withColumnRenamed("id", "doc_id"))


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector: the ten others with the highest inner products, over all vectors."""
    vectors = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantized(F.col("embedding")).alias("values"))
    rows = vectors.select("id", vector_search.sparse(F.col("values")).alias("vector")).select(
        "id", "vector.*").where("terms is not null")
    return vector_search.top_k(rows.where("id % 100 = 0"), rows)
