"""The corpus operators applied to the tables ``documents``, ``labels`` and ``benchmark``.

Each job takes the session and the folder that holds the tables as
``<name>.parquet``. Vocabulary files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm import (boilerplate, decontaminate, language, manifest, near_copies, ngram_lm, odd_sketches, packing,
                          quality, shards, toxicity, vector_codes)

SHARDS = 40


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, number: int) -> Column:
    """True for the documents whose id falls into one of several equal folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality.quality_report(read(spark, tables_dir, "documents"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of four fifths of them."""
    return ngram_lm.score_texts(read(spark, tables_dir, "documents"), ~fold(5, 1)).select(
        "doc_id", fold(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read(spark, tables_dir, "labels"), ~fold(5, 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", fold(5, 0).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs, ~fold(4, 2), vocabulary("piece_bpe_32k.model"))
    return language.identify_languages(docs, model).select("doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id that similarity links lead to."""
    return near_copies.near_copy_classes(read(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes that keep equal texts together."""
    return shards.assign_shards(read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def texts_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that many sites repeat."""
    return boilerplate.remove_boilerplate(read(spark, tables_dir, "documents")).select("doc_id", "text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens cut into sequences whose lengths are powers of two."""
    return packing.pack_pieces(read(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def sketched_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of very similar ones, of which the first is kept."""
    return odd_sketches.sketch_classes(read(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof against the corpus manifest, with every seventh document altered by one character count."""
    return manifest.audit_documents(read(spark, tables_dir, "documents"), fold(7, 0))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as sixteen codebook indexes, with what the code loses."""
    return vector_codes.compress_vectors(read(spark, tables_dir, "embeddings"))
