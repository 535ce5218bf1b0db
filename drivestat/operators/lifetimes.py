"""How long drives last, and the periods that a site's reports leave out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivestat.functions.brand import brand_of
from drivestat.schemas import BRAND_RULES, DEFAULT_BRAND


def first_failures(rows: DataFrame) -> DataFrame:
    """``serial_number, failed_on``: the first date with a failure flag of each drive
    that has one."""
    failed = rows.filter(F.col("failure") == 1)
    return failed.groupBy("serial_number").agg(F.min("date").alias("failed_on"))


def drive_lives(deduped: DataFrame) -> DataFrame:
    """One row per drive: ``serial_number, model, first_date, last_date, failed_on``.

    The model is the text that the drive has on most dates, at ties the smallest.
    """
    days = deduped.groupBy("serial_number", "model", "date").agg(F.max("failure").alias("failure"))
    texts = days.groupBy("serial_number", "model").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failed_on"),
    )
    usual = F.min(F.struct((-F.col("n_days")).alias("rank"), F.col("model")))
    return texts.groupBy("serial_number").agg(
        usual["model"].alias("model"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("failed_on").alias("failed_on"),
    )


def brand_survival(
    lives: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """Per brand and life length at which drives fail: the drives at risk, those that
    fail, and the share expected to live longer (the Kaplan-Meier estimate).

    A drive that does not fail is at risk up to its last date and then leaves
    observation. Lives are counted by length first, so a brand's running sums and
    products go over at most one row for each day.
    """
    life = F.datediff(F.coalesce("failed_on", "last_date"), "first_date")
    lengths = (
        lives.select(brand_of("model", rules, default).alias("brand"), life.alias("days"), "failed_on")
        .groupBy("brand", "days")
        .agg(F.count(F.lit(1)).alias("drives"), F.count("failed_on").alias("failures"))
    )
    longer = Window.partitionBy("brand").orderBy(F.desc("days"))
    up_to = Window.partitionBy("brand").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("drives").over(longer)).filter("failures > 0")
    # The last drive to fail leaves none: a product through logarithms cannot hold that zero.
    kept = 1 - F.col("failures") / F.col("at_risk")
    product = F.exp(F.sum(F.when(kept > 0, F.log(kept)).otherwise(0.0)).over(up_to))
    none_left = F.max((F.col("failures") == F.col("at_risk")).cast("int")).over(up_to) == 1
    return at_risk.select(
        "brand", "days", "at_risk", "failures", F.when(none_left, 0.0).otherwise(product).alias("survival")
    )


def report_gaps(covered: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per site and unbroken run of dates without rows, between its first and last
    date with rows: ``site, gap_start, gap_end, gap_days, rejected_files``.

    ``covered`` has a row per site and date with rows, ``rejected`` one per rejected
    file with its ``site`` and ``date``; repeats in ``covered`` change nothing. Both
    are counted by site and date before the dates of a site are put in order.
    """
    rows = covered.select("site", "date", F.lit(1).alias("covered"), F.lit(0).alias("rejected")).union(
        rejected.select("site", "date", F.lit(0), F.lit(1))
    )
    days = rows.groupBy("site", "date").agg(F.max("covered").alias("covered"), F.sum("rejected").alias("rejected"))
    in_order = Window.partitionBy("site").orderBy("date")
    last_covered = F.max(F.when(F.col("covered") == 1, F.col("date"))).over(in_order)
    runs = (
        days.withColumn("after", last_covered)
        .groupBy("site", "after")
        .agg(F.sum(F.when(F.col("covered") == 0, F.col("rejected")).otherwise(0)).alias("rejected_files"))
        .filter(F.col("after").isNotNull())
    )
    before = F.lead("after").over(Window.partitionBy("site").orderBy("after"))
    return runs.withColumn("before", before).filter(F.datediff("before", "after") > 1).select(
        "site",
        F.date_add("after", 1).alias("gap_start"),
        F.date_sub("before", 1).alias("gap_end"),
        (F.datediff("before", "after") - 1).alias("gap_days"),
        "rejected_files",
    )
