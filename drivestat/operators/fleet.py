"""A fleet over time: how many drives a site has each month, and how many drives of
each model will have to be replaced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fleet_turnover(rows: DataFrame) -> DataFrame:
    """Per site and calendar month: ``site, month, at_start, joined, failed, withdrawn,
    at_end``, the drives in service before it, those that came and went, and those after.

    ``rows`` has ``site, date, serial_number, failure``. A drive is a serial number at a
    site. It joins on its first date and fails on its first date with a failure flag. A
    drive that does not fail is withdrawn on its last date, or still in service if its
    site reports nothing later. Months without rows are filled in. Drives are counted by
    site and date first, so what is put in order for a site is at most a row for each day.
    """
    drives = rows.groupBy("site", "serial_number").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failed_on"),
    )

    def event(date: Column, **counted: Column) -> Column:
        counts = [counted.get(name, F.lit(0)).cast("int").alias(name) for name in ("joined", "failed", "left")]
        return F.struct(date.alias("date"), *counts)

    events = F.array(
        event(F.col("first_date"), joined=F.lit(1)),
        event(F.col("failed_on"), failed=F.lit(1)),
        event(F.col("last_date"), left=F.col("failed_on").isNull()),
    )
    days = (
        drives.select("site", F.inline(events))
        .filter(F.col("date").isNotNull())
        .groupBy("site", "date")
        .agg(F.sum("joined").alias("joined"), F.sum("failed").alias("failed"), F.sum("left").alias("left"))
    )
    last_report = F.max("date").over(Window.partitionBy("site"))
    months = (
        days.withColumn("withdrawn", F.when(F.col("date") < last_report, F.col("left")).otherwise(0))
        .groupBy("site", F.trunc("date", "month").alias("month"))
        .agg(*[F.sum(name).alias(name) for name in ("joined", "failed", "withdrawn")])
    )
    in_order = Window.partitionBy("site").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_order), F.add_months("month", 1))
    ends = months.select(
        "*",
        F.sum(F.col("joined") - F.col("failed") - F.col("withdrawn")).over(in_order).alias("at_end"),
        F.sequence("month", F.add_months(following, -1), F.expr("interval 1 month")).alias("until_next"),
    )
    filled = ends.select("site", "joined", "failed", "withdrawn", "at_end", F.posexplode("until_next").alias("later", "month"))
    change = [F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name) for name in ("joined", "failed", "withdrawn")]
    return filled.select("site", "month", *change, "at_end").select(
        "site", "month",
        (F.col("at_end") - F.col("joined") + F.col("failed") + F.col("withdrawn")).alias("at_start"),
        "joined", "failed", "withdrawn", "at_end",
    )


def _quarter(date: Column | str) -> Column:
    return F.trunc(date, "quarter")


def quarters_at_risk(valid: DataFrame, end: dt.date) -> DataFrame:
    """Per calendar quarter before ``end`` and model: ``quarter, model, drives,
    failures``, the drives at risk and those of them that fail in the quarter.

    A drive is at risk if it is listed in the quarter before and has not failed earlier.
    Its model is the text that it has on most dates before the quarter, at ties the
    smallest. ``valid`` has ``date, serial_number, model, failure``; repeated rows change
    nothing. The dates of a month are the bits of one number, so each task shrinks
    its daily rows to a row for each drive, text and month before the shuffle.
    """
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    months = valid.groupBy("serial_number", "model", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(day).alias("days"), F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failed_on")
    )
    listed = months.groupBy("serial_number", "model", _quarter("month").alias("listed")).agg(
        F.sum(F.bit_count("days")).alias("days"), F.min("failed_on").alias("failed_on")
    )
    # Every quarter's listing counts in that quarter and in all later ones.
    last = _quarter(F.date_sub(F.lit(end), 1))
    seen = listed.filter(F.col("listed") <= last).select(
        "*", F.explode(F.sequence("listed", last, F.expr("interval 3 months"))).alias("quarter")
    )
    before = F.col("listed") < F.col("quarter")
    texts = seen.groupBy("serial_number", "quarter", "model").agg(
        F.sum(F.when(before, F.col("days"))).alias("days"),
        F.max(F.col("listed") == F.add_months("quarter", -3)).alias("recent"),
        F.max(before & F.col("failed_on").isNotNull()).alias("gone"),
        F.max(~before & F.col("failed_on").isNotNull()).alias("fails"),
    )
    usual = F.min(F.when(F.col("days").isNotNull(), F.struct((-F.col("days")).alias("rank"), F.col("model"))))
    drives = texts.groupBy("serial_number", "quarter").agg(
        usual["model"].alias("model"), F.max("recent").alias("recent"), F.max("gone").alias("gone"), F.max("fails").alias("fails")
    )
    return (
        drives.filter(F.col("recent") & ~F.col("gone"))
        .groupBy("quarter", "model")
        .agg(F.count(F.lit(1)).alias("drives"), F.count_if("fails").alias("failures"))
    )


def spare_drive_forecast(at_risk: DataFrame, start: dt.date, prior_drives: float = 500.0) -> DataFrame:
    """Adds ``forecast``, the failures expected among the drives at risk, and keeps the
    quarters from ``start`` on.

    A model is expected to fail as often as in all its earlier quarters. Its rate is drawn
    towards that of all drives as if ``prior_drives`` more had been watched for a quarter,
    so a model with little history follows the fleet. Nothing of the quarter itself or
    later is used but the number of drives that enter it. Without any history half a drive in
    ``prior_drives`` is expected to fail.
    """
    earlier = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    # One row for each quarter.
    fleet = at_risk.groupBy("quarter").agg(F.sum("drives").alias("drives"), F.sum("failures").alias("failures"))
    fleet = fleet.select(
        "quarter", ((so_far("failures", earlier) + 0.5) / (so_far("drives", earlier) + prior_drives)).alias("fleet_rate")
    )
    own = Window.partitionBy("model").orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    rated = at_risk.select("*", so_far("failures", own).alias("failed"), so_far("drives", own).alias("watched"))
    rate = (F.col("failed") + prior_drives * F.col("fleet_rate")) / (F.col("watched") + prior_drives)
    return rated.join(fleet, "quarter").filter(F.col("quarter") >= F.lit(start)).select(
        "quarter", "model", "drives", "failures", (F.col("drives") * rate).alias("forecast")
    )
