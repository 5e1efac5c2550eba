"""From raw documents to packed training sequences, one written table a stage.

Every stage takes the session, the table that the stage before it wrote, and the
folder of the source tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstack.llm.boilerplate import remove_boilerplate
from dimstack.llm.decontaminate import drop_leaks
from dimstack.llm.near_copies import keep_one_of_each
from dimstack.llm.packing import pack_pieces
from dimstack.llm.quality import keep_good
from dimstack.llm.queries import read, vocabulary
from dimstack.sources.warehouse import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites repeat."""
    return remove_boilerplate(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two."""
    return pack_pieces(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_boilerplate),
    ("near copies", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's table; each stage is written to a shared folder, so a lost executor costs one stage at most."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
