"""Scores documents by their toxic passages.

A token's weight is the log-odds of being in a toxic rather than a clean text,
with a Dirichlet prior taken from all training texts, less what every word costs a
passage. A scan over a document's token weights finds every maximal passage in
linear time. How high clean texts of a given length reach by chance follows an
extreme-value law, fitted on clean texts from which no weight was learned; a
document's evidence is how far its passages go beyond that.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir

_TOKEN = re.compile(r"\w+")
#: Lengths of the word beginnings that count as tokens beside whole words.
STEMS = (5, 7)


def word_tokens(word: str) -> list[str]:
    """The word and its beginnings, which stand for all words of a stem."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time.

    Ruzzo and Tompa's scan. A segment keeps the place of the last one before it
    that starts from a lower sum; those between can never join a later one that
    starts lower still, so they are passed over together.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)]).tolist()
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, lower one
    for at in np.flatnonzero(weights > 0).tolist():
        start, left, right = at, sums[at], sums[at + 1]
        lower = len(found) - 1
        while lower >= 0:
            earlier_start, _, earlier_left, earlier_right, next_lower = found[lower]
            if earlier_left < left:
                if earlier_right >= right:
                    break
                start, left = earlier_start, earlier_left
                del found[lower:]
            lower = next_lower
        found.append((start, at + 1, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds of each token, what a word costs a passage, the extreme-value law
    of clean texts (rate, scale) and the logistic curve from evidence to score."""

    log_odds: dict[str, float]
    cost: float
    rate: float = 1.0
    scale: float = 1.0
    bias: float = 0.0
    slope: float = 1.0

    def passages(self, text: str, known: dict[str, float]) -> tuple[list[tuple[int, int, float]], int]:
        """The text's maximal passages by word position, and its number of words.

        ``known`` keeps the weights of words already met. A word weighs what the
        token says of it that says most.
        """
        words = _TOKEN.findall(text.lower())
        for word in set(words).difference(known):
            known[word] = max((self.log_odds.get(t, 0.0) for t in word_tokens(word)), key=abs) - self.cost
        return passages(np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words))), len(words)

    def beyond_chance(self, score: float, n_words: int) -> float:
        """How improbable a passage's score is in a clean text this long; 0 or less
        if one is expected."""
        return self.rate * score - math.log(self.scale * max(n_words, 1))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * evidence))))


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct tokens of each text."""
    for batch in batches:
        tokens = [sorted({t for w in set(_TOKEN.findall(x.lower())) for t in word_tokens(w)}) for x in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "token": tokens})


def _measured(model: ToxicityModel) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The scores of each text's passages above zero, highest first, and its words."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            found = [model.passages(text, known) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "scores": [sorted((score for _, _, score in p), reverse=True) for p, _ in found],
                    "words": [n_words for _, n_words in found],
                }
            )

    return measure


def _extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Rate and scale of the law P(score > x) = 1 - exp(-scale * words * exp(-rate * x))
    for the best score of a text, from its mean and spread once the words are allowed for.
    """
    if len(best) < 10:
        return 1.0, 1.0
    rate = 1.0
    for _ in range(30):
        spread = np.std(best - np.log(words) / rate)
        rate = float(np.clip(math.pi / math.sqrt(6) / max(spread, 1e-3), 0.05, 5.0))
    return rate, math.exp(rate * float(np.mean(best - np.log(words) / rate)) - np.euler_gamma)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope by Newton's method, with a weak pull towards zero."""
    design = np.column_stack([np.ones_like(x), x])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * beta
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 1e-3))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    min_texts: int = 5,
    prior_texts: float = 20.0,
    cost: float = 1.5,
) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic 0/1), at most ``max_labels`` of them.

    The labels are a seeded sample if there are more, small enough to send to
    every task that reads documents. Equal texts count once. Three quarters of the
    texts give the log-odds, the others the law of clean texts and the scores.
    Every token that at least ``min_texts`` texts hold has its own log-odds, drawn
    towards zero as if each kind had ``prior_texts`` more texts with the tokens of
    all; others have none. Null labels and null texts are left out; without both
    kinds of label every score is low.
    """
    checkpoint_dir(documents.sparkSession)
    sample = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = (
        documents.select("doc_id", "text").where("text is not null")
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "text")
        .distinct()
        .checkpoint()
    )
    held_back = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    learned, calibrating = texts.where(~held_back), texts.where(held_back)
    n = dict(learned.groupBy("toxic").count().collect())
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, cost, bias=-5.0, slope=1e-3)
    kind = texts.schema["toxic"].dataType.simpleString()
    counts = (
        learned.mapInPandas(_tokens, f"toxic {kind}, token array<string>")
        .select("toxic", F.explode("token").alias("token"))
        .groupBy("token")
        .agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
        .where(F.col("in_all") >= min_texts)
    )
    prior = prior_texts * F.col("in_all") / (toxic + clean)

    def odds(held: Column, of: int) -> Column:
        return (held + prior) / (of + prior_texts + 1 - held - prior)

    log_odds = F.log(odds(F.col("in_toxic"), toxic) / odds(F.col("in_all") - F.col("in_toxic"), clean))
    tokens = counts.select("token", log_odds.alias("log_odds")).toPandas()
    model = ToxicityModel(dict(zip(tokens["token"], tokens["log_odds"], strict=True)), cost)

    measured = calibrating.mapInPandas(_measured(model), f"toxic {kind}, scores array<double>, words long").toPandas()
    ordinary = measured[(measured["toxic"] == 0) & (measured["scores"].str.len() > 0)]
    rate, scale = _extreme_values(ordinary["scores"].str[0].to_numpy(dtype=float), ordinary["words"].to_numpy())
    model = replace(model, rate=rate, scale=scale)
    evidence = [
        sum(max(0.0, model.beyond_chance(score, n)) for score in scores)
        for scores, n in zip(measured["scores"], measured["words"], strict=True)
    ]
    bias, slope = _logistic(np.array(evidence), measured["toxic"].to_numpy(dtype=float))
    return replace(model, bias=bias, slope=slope)


def _scored(model: ToxicityModel) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if len(known) > 1_000_000:
                    known.clear()
                found, n_words = model.passages(text, known)
                beyond = [(p, e) for p in found if (e := model.beyond_chance(p[2], n_words)) > 0]
                spans = [{"start": a, "end": b, "score": s} for (a, b, s), _ in beyond]
                rows.append((doc_id, model.score(sum(e for _, e in beyond)), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "score", "passages"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the significant passages of every document.

    A passage gives its first word, the word after its last, and its score. A
    null text is scored as an empty one. Repeated rows are scored alike.
    """
    of_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _scored(model),
        f"doc_id {of_id}, score double, passages array<struct<start: long, end: long, score: double>>",
    )
