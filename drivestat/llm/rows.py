"""Shared column rules for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: A word as a regular expression of both Java and Python.
WORD = r"[^\x20\x09-\x0D]+"


def packed(documents: DataFrame, column: str = "document") -> DataFrame:
    """The whole input row as one struct column.

    Operators add their own columns beside it, so an extra input column can
    have any name without clashing with what an operator adds.
    """
    return documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias(column))


def unpacked(rows: DataFrame, text: Column | None = None, column: str = "document") -> DataFrame:
    """The columns of the packed input row again, with the text replaced if given."""
    names = rows.schema[column].dataType.fieldNames()
    return rows.select(
        *[
            (text if text is not None and n == "text" else F.col(f"{column}.`{n}`")).alias(n)
            for n in names
        ]
    )


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_hashes(text: Column) -> Column:
    """A hash of each word in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def word_runs(hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` consecutive words, by start; a shorter
    text is one run.

    ``hashes`` must be a column that holds the word hashes, not the expression
    that makes them, which would be computed again for every word.
    """
    runs = F.transform(
        hashes, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + n) for n in range(1, length)])
    )
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(1)))


def where_computed(rows: DataFrame, condition: str) -> DataFrame:
    """Keeps the rows where a costly boolean column is true.

    Spark moves a plain filter below the steps that make the column, copying
    all of their expressions into it, but not below a column that depends on the
    row's place. Row numbers are never negative, so the copied column is true
    exactly when the given one is.
    """
    placed = F.when(F.monotonically_increasing_id() >= 0, F.col(condition))
    return rows.withColumn("_kept_here", placed).where("_kept_here").drop("_kept_here")
