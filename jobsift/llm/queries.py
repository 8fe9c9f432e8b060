"""The training-data jobs over the tables of a folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import (
    embedding_dedup,
    exact_search,
    hard_negatives,
    jaccard_join,
    language_id,
    mixing,
    packing,
    passage_dedup,
    quality_crf,
    quality_rules,
    ranked_search,
    sharding,
    toxicity,
)
from jobsift.llm.samples import fold


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _with_fold(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Add ``held_out``: whether the row was kept from the model's training."""
    held = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    return scored.withColumn("held_out", held)


def _labels(spark: SparkSession, data_dir: str, label: str, learned: Column) -> DataFrame:
    rows = spark.read.parquet(f"{data_dir}/labels.parquet").where(learned)
    return rows.select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is kept for evaluation."""
    docs = _documents(spark, data_dir)
    net = toxicity.fit(docs, _labels(spark, data_dir, "toxic", fold("doc_id", 5) != 0))
    scored = _with_fold(toxicity.score(docs, net), 5, 0)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes; equal texts share a shard."""
    return sharding.shard(_documents(spark, data_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 4096."""
    return packing.pack(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes them."""
    return quality_rules.judge(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at target weights takes."""
    return mixing.mix_sources(_documents(spark, data_dir)).drop("draw")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the labels is kept for evaluation."""
    docs = _documents(spark, data_dir)
    field = quality_crf.fit(docs, _labels(spark, data_dir, "quality", fold("doc_id", 4) != 2))
    scored = _with_fold(quality_crf.score(docs, field), 4, 2)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a third of them is kept for evaluation."""
    docs = _documents(spark, data_dir)
    model = language_id.fit(docs.where(fold("doc_id", 3) != 1))
    return _with_fold(language_id.identify(docs, model), 3, 1).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occurred before."""
    kept = passage_dedup.remove_repeats(_documents(spark, data_dir), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return embedding_dedup.similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles, and each one's links."""
    return jaccard_join.near_duplicates(_documents(spark, data_dir), size=3, threshold=0.9)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item, to find leaked test items."""
    return ranked_search.search(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=50)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels is moved on, as label noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0, positives=5, k=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors most like every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return exact_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)
