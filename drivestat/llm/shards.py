"""Cuts a corpus into shards of nearly equal size.

Documents with equal text form one group, which stays in one shard. Groups are
ordered by the hash of their text and cut into contiguous shards so that the
largest shard is as small as possible: a binary search finds the smallest
capacity for which a greedy pass needs no more than the wanted shards.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Start positions of shards 1, 2, ... in the ordered group sizes.

    The largest shard is as small as any contiguous partition allows; within
    that capacity each shard ends where its size comes nearest to an even share
    of what is left.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n, total = len(sizes), int(ends[-1])

    def reach(capacity: int) -> np.ndarray:
        """For each start, the furthest end within the capacity."""
        return np.searchsorted(ends, ends + capacity, side="right") - 1

    def fits(capacity: int) -> bool:
        at, end = 0, reach(capacity)
        for _ in range(shards):
            at = int(end[at])
        return at == n

    low, high = max(int(sizes.max(initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    end = reach(low)
    needed = np.zeros(n + 1, dtype=np.int64)  # shards that the groups from here on need
    for at in range(n - 1, -1, -1):
        needed[at] = 1 + needed[end[at]]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = ends[at] + (total - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, share))
        if near > at and share - ends[near - 1] < ends[min(near, n)] - share:
            near -= 1
        first = int(np.searchsorted(-needed, -left))  # from here on the other shards suffice
        at = int(min(max(near, first, at), end[at]))
        cuts.append(at)
    return cuts


def shard_documents(documents: DataFrame, shards: int = 24, buckets: int = 1 << 16, rows_per_task: int = 500_000) -> DataFrame:
    """One row per document with its shard and its place there.

    A document's size is its UTF-8 bytes plus 8 (a null text has none and is
    grouped with the empty text). Groups are gathered in ``buckets`` ranges of
    the text hash; only the size of each range reaches the Spark driver, and a
    range is never split, so equal texts stay together. ``slot`` numbers the
    rows of a shard from 0 without gaps: a shard's rows are spread over tasks
    by a hash of the row, numbered there, and shifted by the counts before them.

    Returns doc_id, size, text_crc32, shard and slot. Repeated rows are placed
    as rows of their own; an empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(buckets)).cast("int").alias("bucket"),
    ).checkpoint()
    by_bucket = rows.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    sizes = np.zeros(buckets, dtype=np.int64)
    sizes[by_bucket["bucket"].to_numpy(dtype=np.int64)] = by_bucket["size"].to_numpy(dtype=np.int64)
    cuts = minimax_cuts(sizes, shards)
    parts = 8 + int(by_bucket["n"].sum()) // (shards * rows_per_task)

    shard = reduce(add, [(F.col("bucket") >= cut).cast("int") for cut in cuts], F.lit(0))
    placed = rows.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part").count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
