"""Finds documents whose sets of five-word runs are alike, by chosen paths.

Every distinct set follows a path in each of several runs: at each step it
chooses one of its members by a hash that all sets share, so two sets choose the
same member as often as their Jaccard similarity. Sets that chose alike meet in
a bucket. Buckets too large for a brute-force comparison are split again by the
next choice, and those still too large at the end are compared in blocks. A pair
may part on the way, so runs are repeated until the share of alike pairs that
never met is below the wanted loss. Sets whose buckets were split part more
often, and get further runs among themselves.

Within a bucket, short sketches rule out most pairs; the sets of the rest are
compared exactly. A pair counts in the first run where it meets, so no list of
pairs is ever made: tasks return the number of links of each set and one row
that ties it to its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir

RUN_WORDS = 5
SKETCH = 128
DEPTH = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of the text's runs of five words, in order.

    Upper and lower case and the kind of white space make no difference. A
    shorter text is one run; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer((" ".join(words) + " ").encode("utf-8", "replace"), dtype=np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    # A word's hash is a polynomial in its bytes, from sums over the whole text.
    place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(int((ends - starts).max()), 0x100000001B3, dtype=np.uint64))
    word = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], starts)
    word = (word ^ (word >> np.uint64(29))) * _MIX
    runs = np.zeros(max(1, len(word) - RUN_WORDS + 1), dtype=np.uint64)
    for n in range(min(RUN_WORDS, len(word))):
        runs = (runs ^ (runs >> np.uint64(32))) * _MIX + word[n : n + len(runs)]
    runs = (runs ^ (runs >> np.uint64(31))) * _MIX
    return np.unique(runs ^ (runs >> np.uint64(30)))


def _set_key(runs: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(runs.tobytes())


def _signed(texts: list[str], turns: int) -> Iterator[tuple[bytes, bytes, list[int]]]:
    """Key, sketch and choices (turns x DEPTH) of each text's set.

    Sketch and choices come from the same hashes. Whether a pair meets and
    whether its sketches are near may then depend on each other, but the two
    losses still add up to no more than their sum.
    """
    seeds = np.random.default_rng(20).integers(1, 1 << 63, (2, max(SKETCH, turns * DEPTH)), dtype=np.int64).astype(np.uint64)
    odd = seeds[0][:, None] | np.uint64(1)
    for text in texts:
        runs = run_hashes(text)
        least = np.full(len(odd), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(runs), 2048):  # parts that fit the processor's cache
            mixed = (runs[None, at : at + 2048] ^ seeds[1][:, None]) * odd
            least = np.minimum(least, mixed.min(axis=1))
        least = (least ^ (least >> np.uint64(33))) * _MIX
        sketch = (least[:SKETCH] >> np.uint64(56)).astype(np.uint8).tobytes()
        yield _set_key(runs), sketch, (least[: turns * DEPTH] >> np.uint64(1)).astype(np.int64).tolist()


def _sign(turns: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame(list(_signed(batch["text"].tolist(), turns)), columns=["node", "sketch", "choices"])
            yield rows.assign(doc_id=batch["doc_id"].to_numpy())

    return sign


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = [run_hashes(text) for text in batch["text"]]
        yield pd.DataFrame({"node": [_set_key(r) for r in runs], "runs": [r.tobytes() for r in runs]})


def _whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that no bucket is spread over two; rows come sorted by bucket."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch["bucket"] == batch["bucket"].iloc[-1]).to_numpy()
        if not last.all() or (held and held[-1]["bucket"].iloc[-1] != batch["bucket"].iloc[0]):
            head = batch[~last]
            whole = [*held, head]
            if held and last.all():
                whole = held
            yield pd.concat(whole, ignore_index=True)
            held = [batch[last]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _first_meeting(rows: pd.DataFrame) -> Callable[[slice], np.ndarray]:
    """For some rows against all: which pairs this bucket has to compare.

    A pair is left to an earlier run if it shares that run's bucket. In a block
    of two halves of an oversized bucket, pairs of the same half belong to
    another block; elsewhere the half is -1.
    """
    met = np.stack(rows["buckets"].to_numpy())
    half = rows["half"].to_numpy()
    crossing = half[0] >= 0

    def new(part: slice) -> np.ndarray:
        pairs = np.ones((len(half[part]), len(half)), dtype=bool)
        for turn in met.T:
            pairs &= (turn[part, None] != turn[None, :]) | (turn[part, None] == 0)
        if crossing:
            pairs &= half[part, None] != half[None, :]
        return pairs

    return new


def _candidates(least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keeps the rows of each bucket with a partner whose sketch is near enough."""

    def small(rows: pd.DataFrame, sketch: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compares the rows of many small buckets at once, by distance in the batch."""
        near = np.zeros(len(rows), dtype=bool)
        bucket = rows["bucket"].to_numpy()
        for step in range(1, int(sizes.max(initial=1))):
            at = np.flatnonzero(bucket[step:] == bucket[:-step])
            alike = at[(sketch[at] == sketch[at + step]).mean(axis=1) >= least]
            near[alike] = near[alike + step] = True
        return near

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            sketch = _matrix(rows["sketch"], "u1")
            size = rows.groupby("bucket")["bucket"].transform("size").to_numpy()
            near = np.zeros(len(rows), dtype=bool)
            few = np.flatnonzero(size <= 16)
            near[few] = small(rows.iloc[few], sketch[few], size[few])
            large = rows[size > 16]
            for at in large.groupby("bucket").indices.values():
                at = large.index.to_numpy()[at]
                new, own = _first_meeting(rows.loc[at]), sketch[at]
                for start in range(0, len(at), 32):
                    part = slice(start, start + 32)
                    alike = ((own[part, None, :] == own[None, :, :]).mean(axis=2) >= least) & new(part)
                    alike[np.arange(alike.shape[0]), np.arange(start, start + alike.shape[0])] = False
                    near[at[part]] |= alike.any(axis=1)
                    near[at] |= alike.any(axis=0)
            yield rows.loc[near, ["bucket", "turn", "half", "node", "buckets"]]

    return keep


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[member] > 1
    owner, member = owner[shared], np.unique(member[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    for first in range(0, int(member.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(member, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[low:high], member[low:high] - first] = 1
        common += holds @ holds.T
    return common


def _links(similarity: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Exact links of each set within its bucket, and the set its group hangs on."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_buckets(batches):
            out = []
            for _, bucket in rows.groupby("bucket", sort=False):
                sets = [np.frombuffer(r, dtype=np.uint64) for r in bucket["runs"]]
                sizes = np.array([len(s) for s in sets], dtype=np.float32)
                common = _overlaps(sets)
                alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
                alike &= _first_meeting(bucket)(slice(None))
                np.fill_diagonal(alike, False)
                hub = np.arange(len(sets))
                while True:  # the lowest number reaches every set of a group
                    lowest = np.minimum(hub, np.where(alike, hub[None, :], len(sets)).min(axis=1))
                    lowest = lowest[lowest]
                    if (lowest == hub).all():
                        break
                    hub = lowest
                nodes = bucket["node"].to_numpy()
                links = alike.sum(axis=1)
                out += [(n, nodes[h], c) for n, h, c in zip(nodes, hub, links.tolist(), strict=True) if c]
            yield pd.DataFrame(out, columns=["node", "hub", "n_links"])

    return link


def _runs_needed(similarity: float, loss: float) -> tuple[int, int]:
    """Number of runs for every set, and for sets whose buckets were split.

    A pair is lost if it never makes the same first choice in the runs of every
    set, or if it does so in a split bucket and then parts in each of all runs.
    Two thirds of the loss are left to the first case, one third to the second.
    """

    def runs(share: float, meeting: float) -> int:
        return max(1, math.ceil(math.log(loss * share) / math.log(1 - meeting))) if meeting < 1 else 1

    few = runs(2 / 3, similarity)
    return few, max(few, runs(1 / 3, similarity**DEPTH))


def _buckets(sets: DataFrame, turns: range, limit: int) -> tuple[DataFrame, DataFrame]:
    """The bucket where each set's path ends in each run (node, turn, bucket, n),
    and the sets (node) with a first bucket that was split."""
    rows = sets.select("node", "choices", F.explode(F.array(*map(F.lit, turns))).alias("turn"))
    rows = rows.withColumn("bucket", F.col("turn").cast("long"))
    ended = None
    for depth in range(DEPTH):
        choice = F.get("choices", F.col("turn") * DEPTH + depth)
        rows = rows.withColumn("bucket", F.xxhash64("bucket", choice)).checkpoint()
        shared = rows.groupBy(F.col("bucket").alias("at")).agg(F.count("*").alias("n")).where("n > 1")
        rows = rows.join(shared, F.col("bucket") == F.col("at")).drop("at")
        done = (rows if depth == DEPTH - 1 else rows.where(F.col("n") <= limit)).select("node", "turn", "bucket", "n")
        ended = done if ended is None else ended.union(done)
        rows = rows.where(F.col("n") > limit).drop("n")
        if depth == 0:
            split = rows.select("node").distinct()
    return ended, split


def _classes(ties: DataFrame) -> DataFrame:
    """Connected groups of (node, hub) rows, as (node, root).

    Every set takes the lowest name among its neighbours and then that of the
    set so named, until nothing changes.
    """
    edges = ties.select("node", "hub").where("node != hub").distinct()
    edges = edges.union(edges.select(F.col("hub"), F.col("node"))).distinct().checkpoint()
    named = edges.groupBy("node").agg(F.least(F.min("hub"), F.col("node")).alias("root")).checkpoint()
    while True:
        around = edges.join(named.select(F.col("node").alias("hub"), "root"), "hub").groupBy("node").agg(F.min("root").alias("near"))
        lower = named.join(around, "node").select("node", "root", F.least("root", "near").alias("lower"))
        jump = named.select(F.col("node").alias("lower"), F.col("root").alias("beyond"))
        moved = lower.join(jump, "lower", "left").select("node", F.least("lower", "beyond").alias("root"), (F.col("root") != F.least("lower", "beyond")).alias("moved")).checkpoint()
        named = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return named


def find_near_copies(documents: DataFrame, similarity: float = 0.8, loss: float = 1e-4, limit: int = 2048) -> DataFrame:
    """Links documents whose sets of five-word runs have at least this similarity.

    Returns one row per document: doc_id; class_id, the lowest doc_id among all
    documents it is linked to, directly or through others (its own if none);
    n_links, the number of different sets linked to its own; n_copies, the
    number of documents with the same set, itself included. Null and empty texts
    are copies of each other. Repeated rows are copies; a null doc_id is never a
    class_id unless its class has no other. An empty table gives an empty result.

    ``loss`` is the accepted share of pairs at exactly ``similarity`` that never
    meet in a bucket, whatever its size; it sets the number of runs.
    """
    checkpoint_dir(documents.sparkSession)
    few, turns = _runs_needed(similarity, loss)
    of_id = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInPandas(
        _sign(turns), f"node binary, sketch binary, choices array<long>, doc_id {of_id}"
    ).checkpoint()
    copies = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    sets = signed.groupBy("node").agg(F.first("sketch").alias("sketch"), F.first("choices").alias("choices")).checkpoint()

    ended, split = _buckets(sets, range(few), limit)
    if turns > few:
        further, _ = _buckets(sets.join(split, "node", "left_semi"), range(few, turns), limit)
        ended = ended.union(further)
    ended = ended.checkpoint()
    paths = ended.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("turn", "bucket"))).alias("by_turn"))
    paths = paths.select(
        "node", F.transform(F.sequence(F.lit(0), F.lit(turns - 1)), lambda t: F.coalesce(F.try_element_at("by_turn", t), F.lit(0))).alias("buckets")
    )
    # Half h of an oversized bucket meets every other half once, and itself.
    halves = F.ceil(F.col("n") / limit).cast("int")
    half = F.pmod(F.xxhash64("node"), halves).cast("int")
    members = (
        ended.withColumns({"half": half, "other": F.explode(F.sequence(F.lit(0), halves - 1))})
        .withColumn("bucket", F.when(halves == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("half", "other"), F.greatest("half", "other"))))
        .select("node", "turn", "bucket", F.when(F.col("half") == F.col("other"), -1).otherwise(F.col("half")).alias("half"))
        .join(paths, "node")
        .withColumn("buckets", F.slice("buckets", F.lit(1), F.col("turn")))  # those of earlier runs
        .join(sets.select("node", "sketch"), "node")
    )
    noise = 4 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    of_row = "bucket long, turn int, half int, node binary, buckets array<long>"
    near = (
        members.repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(_candidates(similarity - noise), of_row)
        .checkpoint()
    )
    wanted = near.select("node").distinct().join(copies, "node").select(F.col("first_id").alias("wanted")).distinct()
    runs = (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        .mapInPandas(_sets, "node binary, runs binary")
        .dropDuplicates(["node"])
    )
    ties = (
        near.join(runs, "node").repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(_links(similarity), "node binary, hub binary, n_links long")
        .checkpoint()
    )
    linked = ties.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(_classes(ties), "node", "left")
    found = copies.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    by_set = found.join(lowest, "root").select("node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return signed.select("doc_id", "node").join(by_set, "node").select("doc_id", "class_id", "n_links", "n_copies")
