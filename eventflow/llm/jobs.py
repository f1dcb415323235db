"""Corpus jobs over the ``documents`` and ``labels`` tables, each a function of the session and the data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventflow.llm import (alignment, exact_dedup, importance, language, licenses, likelihood, mixing, packing, passages,
                           quality_model, quality_rules, secrets, simhash)
from eventflow.llm.storage import saved
from eventflow.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
KEEP_SCORE = 0.3
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row for each piece, with a checksum of its ids."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    groups = exact_dedup.deduplicate(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, exactly or nearly."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: fingerprints over shingles of four words, linked at up to four differing bits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = saved(simhash.fingerprints(docs, shingle_words=4).drop("text"), "prints")
    groups = simhash.near_duplicates(prints, radius=4)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scorer(spark: SparkSession, data_dir: str) -> quality_model.FactorisationMachine:
    """The quality model, fitted on labelled documents outside fold 0 of 5."""
    labels = read_table(spark, data_dir, "labels").where(quality_model.crc_fold("doc_id", 5) != 0)
    return quality_model.train(read_table(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")),
                               ["n_chars"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a reader would call a document good, for all documents; fold 0 of 5 is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    scored = quality_model.with_score(docs, quality_scorer(spark, data_dir), ["n_chars"])
    return scored.select("doc_id", F.coalesce(quality_model.crc_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 (repeating) takes."""
    made = mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return made.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.coalesce(quality_model.crc_fold("doc_id", 4), F.lit(-1))
    model = language.train(docs.where(fold != 2))
    return language.with_language(docs, model).select("doc_id", F.coalesce(quality_model.crc_fold("doc_id", 4) == 2, F.lit(False)).alias(
        "held_out"), "lang_pred", "score", "spans")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(read_table(spark, data_dir, "documents"), LICENSE_PHRASES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and the like, with a digest of the usual kinds."""
    found = secrets.scan_versions(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    usual = F.filter("spans", lambda s: s["rule"] < len(secrets.RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in secrets.RULES]
    return found.select("doc_id", *counts, F.sha2(secrets.joined(usual).cast("binary"), 256).alias("base_sha256"),
                        secrets.joined(F.col("spans")).alias("spans"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much likelier each document is under the benchmark texts than under the corpus, and a draw of 5% by that."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match up in every document."""
    return alignment.align_corpus(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model of those outside fold 1 of 5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(quality_model.crc_fold("doc_id", 5) == 1, F.lit(False))
    scored = likelihood.score_texts(docs, likelihood.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
