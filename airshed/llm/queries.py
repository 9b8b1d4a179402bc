"""The operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import quality
from airshed.llm.clusters import centroid_digest, cluster_vectors, start_key
from airshed.llm.lattice import embedding_groups
from airshed.llm.mixing import mix_sources
from airshed.llm.packing import document_pieces, pack_sequences
from airshed.llm.passages import remove_repeated_passages
from airshed.llm.repeats import remove_repeats
from airshed.llm.simhash import simhash_groups
from airshed.llm.templates import drop_recurring_lines
from airshed.llm.token_counts import token_count
from airshed.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Labelled documents used at most, so that their ids can be sent to every task.
LABELLED = 1_000_000


def _labelled(spark: SparkSession, data_dir: str, labels: DataFrame) -> DataFrame:
    """Documents with a row in ``labels``; beyond ``LABELLED`` rows a sample of them, picked by hash."""
    share = min(1.0, 0.99 * LABELLED / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return _table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rules and likelihood ratio of every document; trusted text is labelled quality 1."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return quality.quality_rules(documents, _labelled(spark, data_dir, good))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, four words and four bits."""
    return simhash_groups(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.93."""
    return embedding_groups(_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the templated lines that three documents share, or two if they are long."""
    return drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document under the 32,000-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _table(spark, data_dir, "documents").select("doc_id", token_count(F.col("text"), model).alias("n_tokens"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed in sequences of at most 1024 tokens, one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = document_pieces(_table(spark, data_dir, "documents"), ranks, max_tokens=1024)
    return pack_sequences(pieces, max_tokens=1024).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weighing 3, 1 and 2 in turn share 150% of all words."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated strings of 200 bytes are cut, as counts and a digest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words are cut, as counts and a digest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return remove_repeated_passages(_table(spark, data_dir, "documents"), length=20).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids of every embedding of 64 components, after five rounds."""
    clusters = cluster_vectors(_table(spark, data_dir, "embeddings"), start_key(F.col("vec_id"), seed=2))
    return clusters.withColumn("centroid_sha256", centroid_digest(F.col("centroid"))).drop("centroid")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The toxicity model of the labelled documents, one in three of which is held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    return fit_toxicity(_labelled(spark, data_dir, labels))


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.7 and above counts as toxic."""
    documents = _table(spark, data_dir, "documents")
    score = toxicity_score(documents, toxicity_model(spark, data_dir))
    scored = documents.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
