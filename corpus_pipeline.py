"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.mixing import mix_sources
from airshed.llm.packing import document_pieces, pack_sequences
from airshed.llm.queries import toxicity_model
from airshed.llm.simhash import simhash_groups
from airshed.llm.templates import drop_recurring_lines
from airshed.llm.text import stored, words
from airshed.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7."""
    model = toxicity_model(spark, sf_dir)
    return docs.where(toxicity_score(docs, model) < 0.7)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines of templates that three share (two if long), their first line aside."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group, the one with the smallest doc_id.

    Documents without an id stay.
    """
    copies = simhash_groups(docs, shingle=4, distance=4).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their target weights: a document comes as often as the mix takes it.

    Of the one document per source that is taken in part, the last copy holds
    as many words as the mix needs.  Repeated rows are taken alike, each for
    itself.  Documents without a word leave the mix.
    """
    mixed = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0).where("taken > 0")
    taken = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(F.max("taken").alias("_taken"))
    sized = docs.withColumn("_words", F.size(words(F.col("text"))))
    copies = sized.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size"))).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_taken") - 1) / F.col("_size")))).alias("_copy"))
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    part = F.array_join(F.slice(words(F.col("text")), F.lit(1), left.cast("int")), " ")
    text = F.when(left < F.col("_size"), part).otherwise(F.col("text"))
    return (copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens, one row per piece of a document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_sequences(document_pieces(docs, ranks, max_tokens=1024), max_tokens=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
