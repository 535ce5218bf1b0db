"""Compact document fingerprints that estimate how alike two texts are.

One-permutation MinHash over runs of five words. Every run is hashed once; the
upper bits of the hash choose one of 256 bins and each bin keeps its smallest
hash. An empty bin takes the value of a filled one chosen by draws that depend
on the bin only (optimal densification), so alike texts fill it alike. A value is
hashed again with the number of the bin that it fills, so that the copies in a short
text are as independent as other bins. The fingerprint keeps the low four bits of
each bin as one hexadecimal digit.

All of it is column expressions on the row at hand: no text leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.llm.rows import packed, word_hashes, word_runs

BINS = 256
RUN_WORDS = 5
_SHIFT = 56  # 64 bits less the 8 that number the bin
_LOW = (1 << _SHIFT) - 1
_DRAWS = 12


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _SHIFT)


def _empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW)) == F.lit(_LOW)


def _filled(bins: Column, filled: Column) -> Column:
    """The bins as digits, empty ones with the value of the bin they draw."""

    def drawn(own: Column) -> Column:
        tries = [
            F.get(bins, F.pmod(F.xxhash64(_bin(own), F.lit(n)), F.lit(BINS)).cast("int"))
            for n in range(_DRAWS)
        ]
        nearest = F.array_min(
            F.transform(filled, lambda v: F.struct(F.xxhash64(_bin(own), _bin(v)).alias("draw"), v.alias("value")))
        )["value"]
        return F.coalesce(*[F.when(~_empty(t), t) for t in tries], nearest, own)

    value = F.transform(bins, lambda own: F.when(_empty(own), F.xxhash64(drawn(own), own)).otherwise(own))
    return F.array_join(F.transform(value, lambda v: F.hex(v.bitwiseAND(F.lit(15)))), "")


def with_fingerprint(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds the fingerprint of ``text`` to each row under ``name``.

    Equal texts have equal fingerprints. A text of fewer than five words is one
    run; a null, empty or blank text has the fingerprint of the empty run.
    """
    # Each step is a column of its own, so that no step is computed once per element.
    columns = [F.col(f"`{c}`") for c in rows.columns if c != name]
    # One value above all others marks each bin, so that every bin appears after sorting.
    marks = F.array(*[F.lit((n << _SHIFT | _LOW) - (1 << 64 if n >= BINS // 2 else 0)) for n in range(BINS)])
    steps = rows.select(*columns, word_hashes(text).alias("_words"))
    steps = steps.select(*columns, F.sort_array(F.concat(word_runs(F.col("_words"), RUN_WORDS), marks)).alias("_hashes"))
    hashes = F.col("_hashes")
    steps = steps.select(
        *columns,
        F.filter(hashes, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(hashes, i - 1)))).alias("_bins"),
    )
    steps = steps.select(*columns, "_bins", F.filter("_bins", lambda v: ~_empty(v)).alias("_filled"))
    return steps.select(*columns, _filled(F.col("_bins"), F.col("_filled")).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common word runs of two fingerprints, from 0 to 1.

    Unequal values agree in their four bits once in sixteen times; that share
    is taken out of the observed agreement.
    """
    same = F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b)
    agreement = F.size(F.array_remove(same, False)) / F.lit(float(BINS))
    chance = 1 / 16
    return F.greatest(F.lit(0.0), (agreement - chance) / (1 - chance))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Every input row as ``document`` with its ``fingerprint``."""
    return with_fingerprint(packed(documents), F.col("document.text"), "fingerprint")
