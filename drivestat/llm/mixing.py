"""Mixes sources to target weights, repeating small sources a bounded number of times.

Capped water-filling: every source asks for its weight's share of all words. A
source stops at ``max_epochs`` times its own size; what it leaves is shared
again by weight among the others until none is above its cap.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestat.llm.rows import packed, unpacked, word_count
from drivestat.session import checkpoint_dir


def cyclic_weights(cycle: tuple[float, ...] = (5, 2, 1)) -> Callable[[Column], Column]:
    """Weights that repeat over the sources in order: 5, 2, 1, 5, 2, 1, ..."""
    return lambda rank: F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")).cast("double")


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table with one row per source (source, source_size).

    ``weight`` gives a source's weight from its rank (from 0, by code point,
    null last). Sources stop in the order of size over weight, so the water
    level follows from running sums over that order; the windows hold one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levelled = ranked.withColumn("level", left / F.sum("weight").over(onward)).withColumn(
        "place", F.row_number().over(order)
    )
    # The first source whose cap lies above the level sets it for all that follow.
    above = F.col("cap") > F.col("level") * F.col("weight")
    level = F.min(F.when(above, F.struct("place", "level"))).over(everything)["level"]
    return levelled.withColumn(
        "target", F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap"))
    ).select("source", "source_size", "target")


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    """Takes each document once more or not, carrying on the words still owed.

    Documents come by size class, largest first, in seeded order within a
    class. What is owed never exceeds half a document by much, so it shrinks
    towards half of the smallest document.
    """
    rows = rows.assign(size_class=np.frexp(rows["size"])[1]).sort_values(
        ["size_class", "draw"], ascending=[False, True], kind="stable"
    )
    owed, extra = 0.0, []
    for size, part in zip(rows["size"].tolist(), rows["share"].tolist(), strict=True):
        owed += size * part
        take = part > 0 and 2 * owed >= size > 0
        owed -= size * take
        extra.append(int(take))
    return rows.assign(extra=extra)[["doc_id", "draw", "size", "source_size", "target", "whole", "extra"]]


def repetitions(documents: DataFrame, weight: Callable[[Column], Column], max_epochs: float = 3.0, seed: int = 7, block_rows: int = 50_000) -> DataFrame:
    """How often the mix takes each document: whole epochs, and one more for some.

    A source taken 2.3 times gives every document twice and a seeded choice of
    documents worth 0.3 of its words once more. Blocks of about ``block_rows``
    documents choose on their own, so a source with a third of all rows is
    spread over many tasks. Sizes are words; null and empty texts have none and
    are not taken. Null sources form one source. Repeated rows are rows of
    their own, an empty table gives an empty result, and reruns agree.

    Returns doc_id, draw (a hash of the row), size, source_size, target, copies.
    """
    checkpoint_dir(documents.sparkSession)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.select("source", "source_size"), weight, max_epochs)
    targets = targets.withColumnRenamed("source", "of").join(
        sizes.select(F.col("source").alias("named"), "n"), F.col("of").eqNullSafe(F.col("named"))
    )
    epochs = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    whole = F.floor(epochs + 1e-9)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "draw", "size", "source_size", "target",
        whole.alias("whole"), F.greatest(epochs - whole, F.lit(0.0)).alias("share"),
        F.pmod("draw", F.ceil(F.col("n") / block_rows)).alias("block"),
    )
    chosen = rows.groupBy("source", "block").applyInPandas(
        _choose,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, draw long, size long, source_size long, target double, whole long, extra long",
    )
    return chosen.select("doc_id", "draw", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def _draw(seed: int, of: str = "") -> Column:
    """A seeded hash that stands for a row."""
    return F.xxhash64(F.lit(seed), F.col(f"{of}doc_id"), F.col(f"{of}text"))


def mixed(documents: DataFrame, weight: Callable[[Column], Column], max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as it is taken.

    Rows equal in doc_id and text are taken equally often, their mean rounded.
    """
    taken = repetitions(documents, weight, max_epochs, seed)
    copies = taken.groupBy(F.col("draw").alias("drawn")).agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    drawn = packed(documents).withColumn("draw", _draw(seed, "document."))
    return unpacked(
        drawn.join(copies.where("copies > 0"), F.col("draw") == F.col("drawn")).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
        )
    )
