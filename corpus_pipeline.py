"""Training corpus pipeline: from raw documents to token ids, in stages written to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import stages
from keelson.session import new_run_dir
from keelson.sources.tables import read_table

#: Name and function of (spark, docs, folder of tables) of each stage, in order.
STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("source_mix", stages.mix_sources),
    ("tokens", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
