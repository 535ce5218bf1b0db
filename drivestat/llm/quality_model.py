"""Learns which documents are good from labels, and scores every document.

A document is described by its word n-grams: single words and pairs, and runs of
three word outlines (lower case, capitalised, all capitals, digits, or the marks
themselves), so that a kind of writing is known even where its words are new. A
word that repeats the one before it counts as such, whatever the word. N-grams are
hashed into a fixed number of places and weighted by how often they occur.

The model is a logistic regression over these places, trained by the
follow-the-regularised-leader rule (FTRL-Proximal): each place has its own
learning rate, and places that say little keep the weight zero. The labelled
documents are dealt into groups of bounded size; each group is learned by one
task, and the weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_MOST_WORDS = 500_000
_SAME = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def outline(token: str) -> str:
    """How a token is written, without its letters; marks stand for themselves."""
    if token.isdigit():
        return "0"
    if not token[0].isalnum():
        return token[:3]
    if token.islower():
        return "a"
    if token.isupper():
        return "A" if len(token) == 1 else "AA"
    return "Aa" if token[1:].islower() else "aA"


class NgramHasher:
    """Places and weights of a text's n-grams among ``2 ** bits`` places."""

    def __init__(self, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._known: dict[str, int] = {}

    def _learn(self, tokens: set[str]) -> None:
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        for token in tokens:
            word, drawn = zlib.crc32(token.lower().encode()), zlib.crc32(outline(token).encode())
            self._known[token] = word << 32 | drawn

    def places(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct places and their values, of length 1 together.

        The last place, one past the hashed ones, is the bias; it is the only one
        of a text without words.
        """
        tokens = _TOKEN.findall(text)
        bias = 1 << (64 - int(self._shift))
        if not tokens:
            return np.array([bias]), np.ones(1)
        try:
            hashes = np.fromiter(map(self._known.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
        except KeyError:
            self._learn(set(tokens))
            hashes = np.fromiter(map(self._known.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
        words, outlines = hashes >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)) + np.uint64(1)
        pairs = np.where(words[1:] == words[:-1], _SAME, words[:-1] * _ODD + words[1:])
        shapes = (outlines[:-2] * _ODD + outlines[1:-1]) * _ODD + outlines[2:]
        mixed = np.concatenate([words, pairs ^ (pairs >> np.uint64(29)), ~shapes]) * _SAME
        at, counts = np.unique(mixed >> self._shift, return_counts=True)
        values = np.sqrt(counts)
        values /= np.linalg.norm(values)
        return np.append(at.astype(np.int64), bias), np.append(values, 1.0)


def follow_the_leader(
    examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
    size: int,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights after one pass over the examples (places, values, label 0 or 1)."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pulled = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pulled / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for at, values, label in examples:
        w = weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        grown = n[at] + gradient * gradient
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
        n[at] = grown
    return weights(slice(None))


@dataclass(frozen=True)
class QualityModel:
    """One weight for each hashed place, and the bias as the last one."""

    weights: np.ndarray
    bits: int


def _described(bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """N-gram places of each text, beside the columns that say where it is learned."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = NgramHasher(bits)
        for batch in batches:
            found = [hasher.places(text) for text in batch["text"]]
            yield batch[["part", "turn", "label"]].assign(places=[f[0] for f in found], weights=[f[1] for f in found])

    return describe


def _learned(bits: int, passes: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["turn", "label"], kind="stable")
        examples = list(zip(group["places"], group["weights"], group["label"], strict=True))
        order = np.concatenate([np.random.default_rng(n).permutation(len(examples)) for n in range(passes)])
        weights = follow_the_leader((examples[i] for i in order), (1 << bits) + 1)
        places = np.flatnonzero(weights)
        return pd.DataFrame({"place": places, "weight": weights[places]})

    return learn


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    group_size: int = 5_000,
    passes: int = 4,
    bits: int = 18,
) -> QualityModel:
    """Learns from ``labels`` (doc_id, quality 0/1), at most ``max_labels`` of them.

    If there are more labels, those with the smallest id hashes are taken; their
    ids are few enough to be sent to every task that reads documents. About
    ``group_size`` documents are learned by one task, ``passes`` times over.
    Labels that are null or neither 0 nor 1 are left out, as are those of unknown
    documents; a null text counts as an empty one, and a repeated row again.
    Without labels every score is one half.
    """
    checkpoint_dir(documents.sparkSession)
    sample = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("label"), F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(max_labels)
        .checkpoint()
    )
    parts = max(1, round(sample.count() / group_size))
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select(F.pmod(F.hash("turn"), F.lit(parts)).alias("part"), "turn", "label", "text")
    )
    learned = (
        texts.mapInPandas(_described(bits), "part int, turn long, label int, places array<int>, weights array<double>")
        .groupBy("part")
        .applyInPandas(_learned(bits, passes), "place int, weight double")
        .groupBy("place")
        .agg((F.sum("weight") / parts).alias("weight"))
        .toPandas()
    )
    weights = np.zeros((1 << bits) + 1, dtype=np.float32)
    weights[learned["place"].to_numpy(dtype=np.int64)] = learned["weight"]
    return QualityModel(weights, bits)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``documents``.

    A null text is scored as an empty one, by the bias alone. Equal texts have
    equal scores.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = NgramHasher(model.bits)
        for texts in batches:
            products = [float(model.weights[at] @ values) for at, values in map(hasher.places, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(products, -30, 30))), dtype="float64")

    return documents.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))
