"""Aligns the tokens of two tokenizers over a corpus.

Tokenizer A is byte-level BPE, tokenizer B a piece model that marks spaces and
falls back to bytes. Where a token of each ends at the same byte, the tokens since
the last such place form a group, and every A token of a group is linked to every B
token of it. How many documents hold a pair of ids linked tells which B id stands
for an A id in practice.

Most links are between two ids of the same bytes. Which B id that is for an A id is
known beforehand, so these pairs are counted in one vector of vocabulary length per
task; only the other pairs are shuffled. The pairs that most documents hold are few
by definition; they are looked up by every task, and only the rest are joined.

Neither tokenizer has a token that reaches over the end of a word into a space, so a
word is aligned once and looked up wherever it stands.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from drivestat.session import work_dir

_MARK = "▁"
#: Where a text is cut into words, each starting with its space. A last space is no
#: word of its own, since the piece model gives no token for an empty one.
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Texts in which a word is more than what stands between two spaces.
_WIDE = re.compile(r"\s |^ | \Z")
#: How a byte-level tokenizer cuts a text before it merges bytes.
_BYTE_LEVEL_CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer words are encoded alone.
_LONG_WORD = 500
_MOST_WORDS = 150_000
_MOST_CHARACTERS = 15_000_000
#: Texts aligned in one go.
_SLICE = 500

#: What can follow an id in the text of the groups; a line ends with its word.
_MARKS = ",|;\n"
_COMMA, _BAR, _SEMICOLON, _LINE_END = range(4)

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: the
    visible ones of Latin-1 for themselves, the others from U+0100 on in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a B piece; ``<0xHH>`` is one byte."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_MARK, " ").encode()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start in turn."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordAligner:
    """Alignments of words, kept from text to text.

    ``counts`` has the numbers of A tokens, B tokens, groups and links by word;
    ``links`` the linked ids (A id << 32 | B id) of all words, from ``starts`` on;
    ``groups`` the ids as text. A word that B does not keep byte for byte is not
    ``exact``.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        values = byte_values()
        special = {t.content for t in self._a.get_added_tokens_decoder().values()}
        vocabulary = self._a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes_a[number] = b"" if token in special else bytes(map(values.__getitem__, token))
        self._merges = self._merging(path_a)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_MARK in piece.lstrip(_MARK) for piece in pieces):
            raise ValueError("the piece model has pieces that reach from one word into the next")
        self.bytes_b = [b"" if self._b.is_control(i) or self._b.is_unknown(i) else piece_bytes(p) for i, p in enumerate(pieces)]
        self._spaced_a = np.array([t.startswith(b" ") for t in self.bytes_a])
        self._spaced_b = np.array([t.startswith(b" ") for t in self.bytes_b])
        self._written = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in _MARKS]
        self._length_a, self._length_b = np.array([*map(len, self.bytes_a)]), np.array([*map(len, self.bytes_b)])
        self._forget()

    def _merging(self, path_a: str) -> Encoding:
        """Tokenizer A for many short words at once, where merging is most of the work."""
        with open(path_a, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        merged = [self._a.token_to_id("".join(m.split(" ") if isinstance(m, str) else m)) for m in merges]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer are not in the order of its merges")
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        return Encoding("byte-level", pat_str=_BYTE_LEVEL_CUT, mergeable_ranks=ranks, special_tokens={})

    def same_bytes(self) -> np.ndarray:
        """For every A id the B id of the same bytes, a whole piece before a single
        byte; -1 if there is none."""
        of = {token: i for i, token in enumerate(self.bytes_b) if token and self._b.is_byte(i)}
        of |= {token: i for i, token in enumerate(self.bytes_b) if token and not self._b.is_byte(i)}
        return np.array([of.get(token, -1) for token in self.bytes_a])

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._characters = 0
        self.groups: list[str] = []
        self.exact = np.zeros(0, dtype=bool)
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)
        self.starts = np.zeros(1, dtype=np.int64)

    def _align(self, words: list[str], ids_a: np.ndarray, ids_b: np.ndarray, first_a: np.ndarray) -> None:
        """Adds words whose tokens lie one after the other; ``first_a`` has the place
        of each word's first A token."""
        ends_a, ends_b = np.cumsum(self._length_a[ids_a]), np.cumsum(self._length_b[ids_b])
        ended = np.zeros(max(ends_a[-1], ends_b[-1]) + 1, dtype=np.int8)
        ended[ends_a] = 1
        ended[ends_b] += 1
        shared = ended == 2
        group_at = np.cumsum(shared) - shared
        # An empty token ends where the one before it does and belongs to that one's group.
        group_a, group_b, n_groups = group_at[ends_a], group_at[ends_b], np.count_nonzero(shared)
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        after_a, after_b = np.cumsum(in_a), np.cumsum(in_b)
        per_a = in_b[group_a]
        links = np.repeat(ids_a.astype(np.int64), per_a) << 32 | ids_b[_ranges((after_b - in_b)[group_a], per_a)]

        word_of_group = np.searchsorted(first_a, after_a - in_a, side="right") - 1
        counts = np.stack(
            [np.bincount(word_of_group, x, len(words)) for x in (in_a, in_b, np.ones_like(in_a), in_a * in_b)], axis=1
        ).astype(np.int64)
        # Every id is written with the mark that follows it; a group's A ids come before its B ids.
        marks_a, marks_b = np.full(len(ids_a), _COMMA), np.full(len(ids_b), _COMMA)
        marks_a[after_a - 1] = _BAR
        marks_b[after_b - 1] = _SEMICOLON
        marks_b[after_b[np.cumsum(counts[:, 2]) - 1] - 1] = _LINE_END
        written = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        written[np.arange(len(ids_a)) + (after_b - in_b)[group_a]] = ids_a * len(_MARKS) + marks_a
        written[np.arange(len(ids_b)) + after_a[group_b]] = ids_b * len(_MARKS) + marks_b
        self.groups.extend("".join(map(self._written.__getitem__, written.tolist())).split("\n")[:-1])
        self._add(words, np.ones(len(words), dtype=bool), counts, links)

    def _add(self, words: list[str], exact: np.ndarray, counts: np.ndarray, links: np.ndarray) -> None:
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words)), strict=True))
        self._characters += sum(map(len, words))
        self._new.append((exact, counts, links))

    def _learn_alone(self, word: str) -> None:
        """A word that holds spaces, or in a block of words that do not all keep their bytes."""
        ids_a = np.array(self._a.encode(f" {word}", add_special_tokens=False).ids)
        ids_b = np.array(self._b.encode(word), dtype=np.int64)
        text = f" {word}".encode()
        if all(b"".join(map(of.__getitem__, ids)) == text for of, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            self._align([word], ids_a, ids_b, np.zeros(1, dtype=np.int64))
        else:
            self.groups.append("")
            self._add([word], np.zeros(1, dtype=bool), np.zeros((1, 4), dtype=np.int64), np.zeros(0, dtype=np.int64))

    def _learn(self, words: list[str]) -> None:
        self._new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        plain = [
            w for w in words if w and len(w) <= _LONG_WORD and " " not in w and _MARK not in w and not w[-1].isspace()
        ]
        blocks = [plain[at : at + 500] for at in range(0, len(plain), 500)]
        texts = [" ".join(block) for block in blocks]
        for block, text, b in zip(blocks, texts, self._b.encode(texts), strict=True):
            a = self._merges.encode_ordinary(f" {text}")
            ids_a, ids_b = np.array(a), np.array(b, dtype=np.int64)
            first = np.flatnonzero(self._spaced_a[ids_a])
            whole = f" {text}".encode()
            if (
                len(first) == len(block) == self._spaced_b[ids_b].sum()
                and b"".join(map(self.bytes_a.__getitem__, a)) == whole
                and b"".join(map(self.bytes_b.__getitem__, b)) == whole
            ):
                self._align(block, ids_a, ids_b, first)
            else:
                for word in block:
                    self._learn_alone(word)
        for word in set(words).difference(plain):
            self._learn_alone(word)
        exact, counts, links = zip(*self._new, strict=True)
        self.exact = np.concatenate([self.exact, *exact])
        self.counts = np.concatenate([self.counts, *counts])
        self.links = np.concatenate([self.links, *links])
        self.starts = np.concatenate([[0], np.cumsum(self.counts[:, 3])])

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words, valid until the next call."""
        cut = [
            text.split(" ") if not _WIDE.search(text) else [word[1:] for word in _CUT.split(f" {text}")] for text in texts
        ]
        if len(self._known) > _MOST_WORDS or self._characters > _MOST_CHARACTERS:
            self._forget()
        new = set().union(*cut).difference(self._known)
        if new:
            self._learn(sorted(new))
        return [np.fromiter(map(self._known.__getitem__, words), dtype=np.int64, count=len(words)) for words in cut]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> WordAligner:
    """The aligner that a worker process keeps, with the words it knows, from task to task."""
    return WordAligner(path_a, path_b)


def _lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Values with their ascending row numbers as one list for each row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _aligned(path_a: str, path_b: str, same: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align_texts(aligner: WordAligner, texts: list[str | None]) -> list[pa.Array]:
        words = [w if text else w[:0] for text, w in zip(texts, aligner.words([t or "" for t in texts]), strict=True)]
        words = [w if aligner.exact[w].all() else w[:0] for w in words]
        sizes = np.array([*map(len, words)])
        every, text_of = np.concatenate(words), np.repeat(np.arange(len(texts)), sizes)
        counts = [np.bincount(text_of, aligner.counts[every, n], len(texts)).astype(np.int64) for n in range(4)]
        hashes = [
            hashlib.sha256(";".join(map(aligner.groups.__getitem__, w.tolist())).encode()).hexdigest() if len(w) else ""
            for w in words
        ]
        n_links = aligner.counts[every, 3]
        links = aligner.links[_ranges(aligner.starts[every], n_links)]
        order = np.lexsort((links, of := np.repeat(text_of, n_links)))
        links, of = links[order], of[order]
        new = np.ones(len(links), dtype=bool)
        new[1:] = (links[1:] != links[:-1]) | (of[1:] != of[:-1])
        at = np.flatnonzero(new)
        times, links, of = np.diff(np.append(at, len(links))).astype(np.int32), links[at], of[at]
        alike = same[links >> 32] == links & 0xFFFFFFFF
        return [
            *map(pa.array, counts), pa.array(hashes, pa.string()),
            _lists(of[alike], (links[alike] >> 32).astype(np.int32), len(texts)), _lists(of[alike], times[alike], len(texts)),
            _lists(of[~alike], links[~alike], len(texts)), _lists(of[~alike], times[~alike], len(texts)),
        ]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        names = ["row", "doc_id", *_COUNTS, "groups_sha256", "same", "same_times", "pairs", "pair_times"]
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                found = align_texts(aligner, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *found], names)

    return align


def _count_same(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(size, dtype=np.int64)
        for batch in batches:
            documents += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        a = np.flatnonzero(documents)
        yield pa.RecordBatch.from_pydict({"a": a, "documents": documents[a]})

    return count


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, documents = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_pydict({"pair": pair, "documents": documents.astype(np.int64)})


def _looked_up(
    same: np.ndarray, best: np.ndarray, pairs: np.ndarray, documents: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the links whose counts every task knows; the other pairs are left."""

    def total(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        ends = np.searchsorted(rows, np.arange(n + 1))
        return sums[ends[1:]] - sums[ends[:-1]]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            flat = {c: batch.column(c).flatten().to_numpy() for c in ("same", "same_times", "pairs", "pair_times")}
            row_of = [np.repeat(np.arange(n), np.diff(batch.column(c).offsets.to_numpy())) for c in ("same", "pairs")]
            held = same[flat["same"]]
            n_best = total(row_of[0], flat["same_times"] * (held == best[flat["same"]]), n)
            count_sum = total(row_of[0], flat["same_times"] * held, n)
            at = np.searchsorted(pairs, flat["pairs"])
            known = np.append(pairs, -1)[at] == flat["pairs"]
            held = np.append(documents, 0)[at] * known
            n_best += total(row_of[1], flat["pair_times"] * (known & (held == best[flat["pairs"] >> 32])), n)
            count_sum += total(row_of[1], flat["pair_times"] * held, n)
            rest = [_lists(row_of[1][~known], flat[c][~known], n) for c in ("pairs", "pair_times")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best), pa.array(count_sum), *rest],
                ["row", "n_best", "count_sum", "pairs", "pair_times"],
            )

    return look_up


def link_tokens(documents: DataFrame, path_a: str, path_b: str, known_pairs: int = 200_000) -> DataFrame:
    """How the tokens of two tokenizers meet in every row of ``documents`` (doc_id, text).

    ``path_a`` names a byte-level BPE file of ``tokenizers``, ``path_b`` a
    ``sentencepiece`` model. Each text is read with one space before it. Per row:
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, how many links are to the
    B id that most documents link to their A id (``n_best``, ties included), the
    documents that hold each link's pair, summed (``count_sum``), and the hash of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not keep byte for byte,
    have no tokens: zeros and an empty hash. Repeated rows count as documents of
    their own. At most ``known_pairs`` pairs are looked up instead of joined: those
    that more than one in so many of all pair occurrences are of.
    """
    spark = documents.sparkSession
    aligner = WordAligner(path_a, path_b)
    same_id, size = aligner.same_bytes(), len(aligner.bytes_a)
    of_id = documents.schema["doc_id"].dataType.simpleString()
    stored = work_dir(spark, "token-links")
    (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(
            _aligned(path_a, path_b, same_id),
            f"row long, doc_id {of_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>",
        )
        .write.option("compression", "zstd").parquet(f"{stored}/texts")
    )
    texts = spark.read.parquet(f"{stored}/texts")

    in_texts = (
        texts.select("same").mapInArrow(_count_same(size), "a long, documents long")
        .groupBy("a").agg(F.sum("documents").alias("documents")).toPandas()
    )
    same = np.zeros(size, dtype=np.int64)
    same[in_texts["a"]] = in_texts["documents"]

    (
        texts.select("pairs").mapInArrow(_count_pairs, "pair long, documents long")
        .groupBy("pair").agg(F.sum("documents").alias("documents"))
        .write.parquet(f"{stored}/pairs")
    )
    pairs = spark.read.parquet(f"{stored}/pairs")
    # One row for each A id.
    highest = pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("documents")).toPandas()
    best = same.copy()
    best[highest["a"]] = np.maximum(best[highest["a"]], highest["documents"])
    occurrences = pairs.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") > occurrences / known_pairs
    known = pairs.where(common).orderBy("pair").toPandas()

    looked_up = texts.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(
        _looked_up(same, best, known["pair"].to_numpy(dtype=np.int64), known["documents"].to_numpy(dtype=np.int64)),
        "row long, n_best long, count_sum long, pairs array<long>, pair_times array<int>",
    )
    looked_up.write.option("compression", "zstd").parquet(f"{stored}/sums")
    sums = spark.read.parquet(f"{stored}/sums")
    of_a = spark.createDataFrame([(a, n) for a, n in enumerate(best.tolist()) if n], "a long, best long")
    rare = (
        pairs.where(~common)
        .join(F.broadcast(of_a), F.shiftright("pair", 32) == F.col("a"))
        .select("pair", "documents", (F.col("documents") == F.col("best")).cast("long").alias("is_best"))
    )
    joined = (
        sums.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
        .join(rare, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("is_best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    totals = (
        sums.select("row", "n_best", "count_sum").union(joined)
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return texts.select("row", "doc_id", *_COUNTS, "groups_sha256").join(totals, "row").select(
        "doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"
    )
