"""The corpus operators applied to the tables of one folder, with their
production settings. Each function reads whole tables and returns every row of
its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivestat.llm import line_runs, mixing, near_copies, packing, quality, quality_model, repeated_spans, shards
from drivestat.llm import token_links, toxicity, vector_codes


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(*columns)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after the lines held by ten documents or more are gone:
    its number of lines before, how many went, and the hash of what is left."""
    cleaned = line_runs.drop_common_lines(read_documents(spark, folder, "doc_id", "text"), min_documents=10)
    return cleaned.select(
        F.col("document.doc_id").alias("doc_id"), "kept.n_lines", "kept.n_dropped",
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts
    share a shard."""
    placed = shards.shard_documents(read_documents(spark, folder, "doc_id", "text"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes when sources weigh 5, 2, 1
    in turn and none is repeated more than three times."""
    taken = mixing.repetitions(
        read_documents(spark, folder, "doc_id", "text", "source"), mixing.cyclic_weights((5, 2, 1)), max_epochs=3.0
    )
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_documents(spark, folder, "doc_id", "text"), tokenizer, size=2048, end_id=1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the
    other fifth, chosen by a checksum of the id, is held out."""
    documents = read_documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, its distance from its language, and
    whether the rules keep it."""
    return quality.judge_documents(read_documents(spark, folder, "doc_id", "text", "lang")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.find_near_copies(read_documents(spark, folder, "doc_id", "text"), similarity=0.8)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier one holds."""
    cleaned = repeated_spans.remove_repeated_spans(read_documents(spark, folder, "doc_id", "text"))
    return cleaned.select(F.col("document.doc_id").alias("doc_id"), "kept.n_sentences", "kept.n_removed", "kept.text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels; the
    other fifth, chosen by a checksum of the id, is held out. A document counts as
    good from 0.3 on, so that doubtful ones stay."""
    documents = read_documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.fit_quality(documents, labels.where(~held_out))
    return quality_model.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as sixteen entry numbers in hexadecimal digits, with
    its error and that of its label."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, books))
    return coded.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual
    the links between their tokens are in the corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return token_links.link_tokens(
        read_documents(spark, folder, "doc_id", "text"),
        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
