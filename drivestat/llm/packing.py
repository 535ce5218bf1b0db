"""Packs documents into token sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences first; its rest, and
every shorter document, is placed by the sum-of-squares rule: among the fill
levels that still have room, take the one that leaves the smallest sum of
squared counts of partially filled sequences. That keeps all levels about
equally common, so a good partner stays available for whatever comes next.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.llm.tokens import WordTokenizer
from drivestat.session import checkpoint_dir


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, loaded once; Spark's tasks are the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def place_by_squares(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, placed one after another."""
    count = np.zeros(size + 1, dtype=np.int64)  # partially filled sequences by fill level
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    sequences, offsets, opened = [], [], 0
    for length in lengths:
        # The change in the sum of squares, halved, if the piece goes to each level.
        change = (count[length:] - count[: size + 1 - length]).astype(np.float64) + 1
        change[0] = count[length] + 0.5
        change[-1] = 0.5 - count[size - length] if length < size else 0.0
        change[1:][count[1 : size + 1 - length] == 0] = np.inf
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest of equals
        if level:
            at = waiting[level].pop()
            count[level] -= 1
        else:
            at, opened = opened, opened + 1
        if level + length < size:
            count[level + length] += 1
            waiting[level + length].append(at)
        sequences.append(at)
        offsets.append(level)
    return sequences, offsets


def _pieces(tokenizer_file: str, end_id: int, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts each document's ids into whole sequences and a rest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                for doc_id, ids in zip(part["doc_id"], tokenizer.encode(part["text"].tolist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def _pack(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable")
        sequences, offsets = place_by_squares(pieces["length"].tolist(), size)
        group = int(pieces["lot"].iloc[0]) << 32
        return pieces.assign(sequence_id=[group + s for s in sequences], offset=offsets).drop(columns="lot")

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    end_id: int = 1,
    lot_pieces: int = 50_000,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document's ids end with ``end_id``; a null or empty text is that id alone.
    Pieces are dealt by hash to lots of about ``lot_pieces``, and each lot fills
    sequences of its own, longest pieces first. A lot leaves some sequences
    partly filled, which is little beside the thousands that it fills. Repeated
    rows are packed as rows of their own; an empty table gives an empty result.

    Returns doc_id, start, length, ids_crc32 (of the little-endian ids),
    doc_tokens, sequence_id and offset.
    """
    checkpoint_dir(documents.sparkSession)
    of_id = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {of_id}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_pieces(tokenizer_file, end_id, size), columns)
        .checkpoint()  # read twice, and tokenizing is the costly part
    )
    lots = 1 + pieces.count() // lot_pieces
    lot = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(lots))
    return pieces.withColumn("lot", lot).groupBy("lot").applyInPandas(_pack(size), f"{columns}, sequence_id long, offset long")
