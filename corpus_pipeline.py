"""From raw documents to training shards: drop toxic and repeated texts and benchmark leaks, mix sources, cut shards.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of `documents`. The next stage works on all rows that
the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimscope.llm import decontamination, mixing, near_dedup, sharding, toxicity
from claimscope.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.7. The models learn from the labelled rows of `docs`."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    score = toxicity.scorer(spark, toxicity.fit(toxicity.labelled(docs, labels)))
    return docs.where(score("text") < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with 5-word shingle sets at least 80% alike: the one with the smallest id."""
    return near_dedup.without_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of `benchmark`."""
    return decontamination.without_items(docs, "text", decontamination.benchmark_searches(spark, data_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each stage's result written as Parquet and read by the next."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
