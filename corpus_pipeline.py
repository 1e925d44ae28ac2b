"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and decides about
all of them: lines and documents of poor quality go, then passages that stand
elsewhere, then near duplicates, then documents that give away benchmark
questions. What is left is tokenized and packed.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # folder with documents.parquet and benchmark.parquet

The vocabulary is read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.llm.contamination import drop_contaminated
from ordersight.llm.line_chunks import drop_repeated_lines
from ordersight.llm.packing import default_vocabulary, pack_documents
from ordersight.llm.quality import clean_documents
from ordersight.llm.similar_documents import keep_one_per_group
from ordersight.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents left, with their ids and places in the training sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
