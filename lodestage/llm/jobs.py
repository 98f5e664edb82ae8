"""Corpus jobs: each reads its tables from a folder, applies one operation of this
package to all their rows and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestage.llm.alignment import tokenizer_alignment
from lodestage.llm.decontaminate import leaked_items
from lodestage.llm.likelihood import train_masked_model
from lodestage.llm.mixing import damped_weights, mix_sources
from lodestage.llm.neardup import near_duplicates
from lodestage.llm.neighbours import nearest_neighbours
from lodestage.llm.quality import train_quality_model
from lodestage.llm.repeats import without_repeats
from lodestage.llm.resampling import importance_sample
from lodestage.llm.simhash import similar_fingerprints
from lodestage.llm.tokens import token_count

TOKEN_LIMIT = 2048
GOOD_SCORE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document, learning from the labels not held out."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(~held_out())
    model = train_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"),
                         model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def token_counts(spark: SparkSession, tables_dir: str,
                 tokenizer_file: str | None = None) -> DataFrame:
    """Count the bytes and tokens of every document and flag those over the limit."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the bytes that repeat 100 bytes of earlier text."""
    cut = without_repeats(table(spark, tables_dir, "documents"))
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains."""
    return leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest embeddings to each whose id is divisible by 100."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in a mix that favours small sources over their size."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    size = F.col("n_bytes")
    mixed = mix_sources(docs, damped_weights(docs, size), size)
    return mixed.select("document.doc_id", "document.source", "slot", "place", "on_target")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how well every document reads, under a model of all documents."""
    docs = table(spark, tables_dir, "documents")
    model = train_masked_model(docs)
    scored = docs.select("doc_id", model.score_column(F.col("text")).alias("scored")).select("doc_id", "scored.*")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents whose words are most like those of the benchmark."""
    return importance_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints are close."""
    return similar_fingerprints(table(spark, tables_dir, "documents"))


def tokenizer_agreement(spark: SparkSession, tables_dir: str, byte_level_file: str | None = None,
                        piece_file: str | None = None) -> DataFrame:
    """Align the tokens that two public tokenizers give every document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return tokenizer_alignment(table(spark, tables_dir, "documents"),
                               byte_level_file or os.path.join(folder, "byte_bpe_50k.json"),
                               piece_file or os.path.join(folder, "piece_bpe_32k.model"))
