"""Corpus preparation from raw documents to packed training sequences.

Stages: drop documents of low quality, exact copies and near copies, mix the sources, and pack what is left. Each stage
reads what the one before has written as Parquet, so a failed run can go on from its last whole stage. Every stage takes
nulls in any column, repeated rows, empty tables and columns of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm import exact_dedup, jobs, mixing, packing, quality_model, simhash
from eventflow.session import scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels of ``sf_dir``, doesn't reject."""
    name = "quality_model_score"
    scored = quality_model.with_score(docs, jobs.quality_scorer(spark, sf_dir), ["n_chars"], name)
    return scored.where(F.col(name) >= jobs.KEEP_SCORE).drop(name)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.keep_one_per_text(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every SimHash group: shingles of four words, up to four differing bits."""
    return simhash.keep_one_per_group(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares of all words."""
    return mixing.sampled(docs, jobs.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, one row for each piece of a document."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; every result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
