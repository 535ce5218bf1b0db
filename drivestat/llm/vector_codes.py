"""Compresses vectors into short codes with product quantization.

Vectors are turned into integers and cut into equal parts; each part is replaced
by the number of the nearest entry of its position's codebook. Codebooks are
refined by rounds of assigning every part and moving each entry to the mean of its
parts, in integers throughout, so that every run gives the same codes.

The nearest entry is found by slicing. The entries' coordinates are sorted in each
dimension, and every place of that order keeps a 64-bit mask of the entries before
it. The entries within a radius of a part in one dimension are then the difference
of two masks, and the masks of all dimensions ANDed leave the entries in a box
around the part. Only these are measured. The nearest of them is the answer if it
lies within the radius; otherwise its distance is the radius that is sure to hold
the answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir

#: A mask has one bit for each entry.
MOST_ENTRIES = 64
#: Integers beyond this count as this, so that squared distances fit 64 bits.
_LARGEST = 2**28


class SlicedCodebook:
    """The entries (one row each) of one part position, ready to be searched."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), dtype=np.uint64)
        self._before = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        near = np.sqrt(apart.min(axis=1).astype(float)) if len(entries) > 1 else np.ones(1)
        self._radius = int(np.median(near)) + 1

    def _inside(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries in the box of each part."""
        mask = np.full(len(parts), np.iinfo(np.uint64).max, dtype=np.uint64)
        for d in range(parts.shape[1]):
            coordinates, before = self._sorted[:, d], self._before[:, d]
            low = np.searchsorted(coordinates, parts[:, d] - radius, side="left")
            high = np.searchsorted(coordinates, parts[:, d] + radius, side="right")
            mask &= before[high] ^ before[low]
        return mask

    def _best(self, parts: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry in each mask and its squared distance; -1 in an empty one."""
        index = np.full(len(parts), -1)
        distance = np.full(len(parts), np.iinfo(np.int64).max)
        left = np.flatnonzero(mask)
        mask = mask[left]
        while len(left):
            lowest = mask & (~mask + np.uint64(1))
            entry = np.log2(lowest.astype(np.float64)).astype(np.int64)
            found = ((parts[left] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = found < distance[left]  # an equal one of a higher number is not
            index[left[nearer]], distance[left[nearer]] = entry[nearer], found[nearer]
            mask = mask ^ lowest
            left, mask = left[mask > 0], mask[mask > 0]
        return index, distance

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest at ties) and its squared distance."""
        index, distance = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
        open_rows, radius = np.arange(len(parts)), np.full(len(parts), self._radius)
        while len(open_rows):
            here = parts[open_rows]
            found, apart = self._best(here, self._inside(here, radius))
            some = found >= 0
            settled = some & (apart <= radius * radius)
            index[open_rows[settled]], distance[open_rows[settled]] = found[settled], apart[settled]
            sure = np.ceil(np.sqrt(np.where(some, apart, 0).astype(float))).astype(np.int64) + 1
            radius = np.where(some, sure, 2 * radius)[~settled]
            open_rows = open_rows[~settled]
        return index, distance


@dataclass(frozen=True)
class Codebooks:
    """Entries as integers by part position, entry and place within the part."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash of all integers in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def sliced(self) -> list[SlicedCodebook]:
        return [SlicedCodebook(entries) for entries in self.entries]


def usable(vector: Column) -> Column:
    """True for a vector that is not null and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def _integers(column: pa.Array, shape: tuple[int, int], scale: int) -> np.ndarray:
    """Vectors as integers by row, part position and place, zeros behind short ones."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    table = np.zeros((len(column), shape[0] * shape[1]), dtype=np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table[rows, places] = np.clip(np.floor(flat * scale), -_LARGEST, _LARGEST)
    return table.reshape(len(column), *shape)


def _sums(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each entry, how many parts of a task are nearest to it, and their sums."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        sliced = books.sliced()
        counts = np.zeros((parts, entries), dtype=np.int64)
        sums = np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            vectors = _integers(batch.column("vector"), (parts, width), books.scale)
            for p, book in enumerate(sliced):
                nearest, _ = book.nearest(vectors[:, p])
                counts[p] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[p], nearest, vectors[:, p])
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": np.repeat(p, width), "entry": np.repeat(e, width), "place": np.tile(np.arange(width), len(p)),
            "parts": np.repeat(counts[p, e], width), "total": sums[p, e].ravel(),
        })

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks of the usable rows of ``vectors`` (vec_id, embedding).

    A component x becomes floor(scale * x). The codebooks start as the parts of
    the ``entries`` rows with the smallest ids (null ids last, a repeated row
    again); with fewer rows there are fewer entries. Every round reads all rows;
    an entry that no part is nearest to stays. Vectors shorter than the longest
    one, or than a multiple of ``parts``, count as if zeros followed.
    """
    if not 1 <= entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {MOST_ENTRIES} entries")
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    shape = (parts, max(1, -(-longest // parts)))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()
    seeds = _integers(first.column("vector"), shape, scale) if first.num_rows else np.zeros((0, *shape), dtype=np.int64)
    books = Codebooks(seeds.transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(seeds) else 0):
        moved = (
            kept.select("vector")
            .mapInArrow(_sums(books), "part long, entry long, place long, parts long, total long")
            .groupBy("part", "entry", "place")
            .agg(F.sum("parts").alias("parts"), F.sum("total").alias("total"))
            .toPandas()
        )
        means = books.entries.copy()
        means[moved["part"], moved["entry"], moved["place"]] = moved["total"] // moved["parts"]
        books = Codebooks(means, scale)
    return books


def _coded(books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.entries.shape
        sliced = books.sliced()
        for batch in batches:
            vectors = _integers(batch.column("vector"), (parts, width), books.scale)
            found = [book.nearest(vectors[:, p]) for p, book in enumerate(sliced)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = np.sum([apart for _, apart in found], axis=0)
            rest = [batch.column(name) for name in batch.schema.names if name != "vector"]
            names = [name for name in batch.schema.names if name != "vector"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], [*names, "code", "error"]
            )

    return encode


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id, label, code, error`` of every usable row of ``vectors``
    (vec_id, embedding, label).

    The code has one byte for each part, the number of its nearest entry; the
    error is the squared distance between the vector and what the code stands for.
    """
    of = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return (
        vectors.where(usable(F.col("embedding")))
        .select("vec_id", "label", F.col("embedding").alias("vector"))
        .mapInArrow(_coded(books), f"vec_id {of['vec_id']}, label {of['label']}, code binary, error long")
    )


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors of all rows of the same label together;
    rows without a label count as one label.

    Errors are added up before rows meet their label's sum, so a label that holds
    much of the table moves as one row per task.
    """
    checkpoint_dir(coded.sparkSession)
    coded = coded.checkpoint()
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
