"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and is stored before
the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestat.llm import line_runs, mixing, near_copies, packing, quality
from drivestat.llm.rows import unpacked, where_computed
from drivestat.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return unpacked(where_computed(quality.judge_documents(docs), "kept"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    cleaned = line_runs.drop_common_lines(docs, min_documents=10)
    return unpacked(cleaned, text=F.col("kept.text"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest doc_id of each class of near copies, and all
    documents without a doc_id. Where different texts share that doc_id, all stay."""
    classes = near_copies.find_near_copies(docs.select("doc_id", "text"), similarity=0.8)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    others = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]).union(others)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2, 1 in turn,
    and none is repeated more than three times."""
    return mixing.mixed(docs, mixing.cyclic_weights((5, 2, 1)), max_epochs=3.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, size=2048, end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table and returns the last result."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
