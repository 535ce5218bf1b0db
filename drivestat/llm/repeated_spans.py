"""Removes passages that repeat across or within documents.

Every run of consecutive sentences that is just long enough to hold
``min_words`` words is hashed, from each sentence forwards and backwards. The
first document (by doc_id) with a run keeps it; everywhere else the sentences
that the run covers go.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drivestat.llm.rows import packed

#: Where sentences end. A capital letter starts one even without an end mark
#: before it, since passages are often pasted into the middle of a sentence.
_END = re.compile(r"[.!?\n]+\s*|\s+(?=[A-ZÀ-ÖØ-Þ])")


def sentence_runs(text: str, min_words: int) -> tuple[list[str], list[tuple[bytes, int, int]]]:
    """The text cut into sentences, and each run's hash, first and end sentence.

    The sentences joined give the text again. Case and white space make no
    difference to a hash.
    """
    ends = [0, *(found.end() for found in _END.finditer(text)), len(text)]
    sentences = [text[a:b] for a, b in zip(ends, ends[1:]) if b > a]
    words = [s.lower().split() for s in sentences]
    spans, held, end = [], 0, 0
    for start in range(len(sentences)):  # forwards: the shortest run from each start
        while held < min_words and end < len(sentences):
            held += len(words[end])
            end += 1
        if held < min_words:
            break
        spans.append((start, end))
        held -= len(words[start])
    known, held, start = set(spans), 0, 0
    for end in range(1, len(sentences) + 1):  # backwards: the shortest run to each end
        held += len(words[end - 1])
        while held - len(words[start]) >= min_words:
            held -= len(words[start])
            start += 1
        if held >= min_words and (start, end) not in known:
            spans.append((start, end))
    joined = [" ".join(w) for w in words]
    return sentences, [(xxhash.xxh3_128_digest(" ".join(joined[a:b]).encode("utf-8", "replace")), a, b) for a, b in spans]


def _runs(min_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [list({run for run, _, _ in sentence_runs(text or "", min_words)[1]}) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs})

    return hashes


def _without_repeats(min_words: int):
    @F.pandas_udf(StructType().add("text", "string").add("n_sentences", "long").add("n_removed", "long"))
    def clean(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, elsewhere in zip(texts, repeated, strict=True):
            sentences, runs = sentence_runs(text or "", min_words)
            seen = set() if elsewhere is None else set(elsewhere)
            covered: set[int] = set()
            for run, start, end in sorted(runs, key=lambda r: r[1:]):
                if run in seen:
                    covered.update(range(start, end))
                seen.add(run)
            kept = [s for i, s in enumerate(sentences) if i not in covered]
            rows.append(("".join(kept), len(sentences), len(covered)))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    return clean


def remove_repeated_spans(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """Every input row as ``document``, with ``kept``: the text without repeated
    passages, its sentences before, and how many went.

    Only hashes travel between tasks, counted before they are shuffled, so a
    passage in a third of all documents costs one row a task. A null text gives
    an empty one. Rows that share a doc_id are one document, and rows without
    one lose only what they repeat themselves. An empty table gives an empty
    result.
    """
    of_id = documents.schema["doc_id"].dataType.simpleString()
    runs = (
        documents.select("doc_id", "text")
        .mapInPandas(_runs(min_words), f"doc_id {of_id}, runs array<binary>")
        .select("doc_id", F.explode("runs").alias("run"))
    )
    repeated = (
        runs.groupBy(F.col("run").alias("repeated"))
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    again = (
        runs.join(repeated, (F.col("run") == F.col("repeated")) & (F.col("doc_id") > F.col("first_id")))
        .groupBy(F.col("doc_id").alias("held_by"))
        .agg(F.collect_set("run").alias("again"))
    )
    return (
        packed(documents)
        .join(again, F.col("document.doc_id") == F.col("held_by"), "left")
        .select("document", _without_repeats(min_words)(F.col("document.text"), F.col("again")).alias("kept"))
    )
