"""Removes lines that many documents share.

The lines seen so far are kept as levelled sorted runs: tables of (line key,
number of documents), sorted by key. A batch of documents counts its line keys,
drops by anti-join those that the runs already know to be common, and adds the
rest as a new run. When a level holds ``fanout`` runs they are merged into one
run of the next level, so a corpus of n batches is kept in about log(n) runs
and each count is rewritten only once a level.

A line's key is the line without surrounding white space and with A-Z in lower
case, as a 128-bit hash. Empty keys are never common.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from drivestat.llm.rows import SPACES, packed
from drivestat.session import work_dir


def _key(line: str) -> bytes | None:
    """The line's key; None for a blank line."""
    bare = line.strip(SPACES)
    return xxhash.xxh3_128_digest(bare.encode().lower()) if bare else None


@F.pandas_udf(ArrayType(BinaryType()))
def _line_keys(texts: pd.Series) -> pd.Series:
    """Distinct keys of each text's lines, without the empty one."""
    return pd.Series([list({_key(line) for line in (text or "").split("\n")} - {None}) for text in texts])


class LineRuns:
    """Levelled runs of line keys with the number of documents that hold each.

    ``levels`` lists the stored runs by level; pass the levels of an earlier
    object to go on with its runs. Keys that reached ``min_documents`` are no
    longer counted, so counts are exact only below it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        fanout: int = 4,
        levels: list[list[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels = levels or []
        self._written = sum(map(len, self.levels))

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        self._written += 1
        counts.sortWithinPartitions("line_key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("line_key binary, n_documents long").parquet(*paths)
        return runs.groupBy("line_key").agg(F.sum("n_documents").alias("n_documents"))

    def common(self) -> DataFrame | None:
        """Keys held by at least ``min_documents`` documents; None before the first run."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return None
        return self._merged(paths).where(F.col("n_documents") >= self.min_documents).select("line_key")

    def add(self, documents: DataFrame) -> None:
        """Counts the line keys of a new batch into the runs."""
        counts = (
            documents.select(F.explode(_line_keys(F.col("text"))).alias("line_key"))
            .groupBy("line_key")
            .agg(F.count("*").alias("n_documents"))
        )
        known = self.common()
        self._write(counts if known is None else counts.join(known, "line_key", "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without_lines(texts: pd.Series, common: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, common, strict=True):
        lines = (text or "").split("\n")
        kept = lines
        if keys is not None and len(keys):
            drop = set(keys)
            kept = [
                line
                for line in lines
                if _key(line) not in drop
            ]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_lines(documents: DataFrame, common: DataFrame) -> DataFrame:
    """Drops every line whose key is in ``common`` (one column ``line_key``).

    Returns ``document`` (the input row) and ``kept`` (text, n_lines before
    dropping, n_dropped). Only the keys of common lines travel to their
    documents, so a line in a third of all documents moves as short rows that
    the join can split. A null text counts as one empty line and is returned as
    an empty text. Rows that share a doc_id, a null one too, are each cleaned.
    """
    held = documents.select("doc_id", F.explode(_line_keys(F.col("text"))).alias("line_key"))
    by_document = (
        held.join(common, "line_key", "left_semi")
        .groupBy(F.col("doc_id").alias("held_by"))
        .agg(F.collect_set("line_key").alias("common_keys"))
    )
    rows = packed(documents)
    return rows.join(by_document, F.col("document.doc_id").eqNullSafe(F.col("held_by")), "left").select(
        "document", _without_lines(F.col("document.text"), F.col("common_keys")).alias("kept")
    )


def drop_common_lines(documents: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Drops the lines found in at least ``min_documents`` documents, everywhere.

    The documents pass through the runs in ``batches`` parts, then lose the
    lines that proved common over all of them. An empty table gives an empty
    result. See :func:`drop_lines` for the columns.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, work_dir(spark, "line-runs"), min_documents, fanout=batches)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    reduce(lambda _, n: runs.add(documents.where(part == n)), range(batches), None)
    return drop_lines(documents, runs.common())
