"""The risk that a drive fails soon, learned from earlier years.

A drive is judged once a month, on the first date on which it is listed, by its model,
its days in service and its SMART readings on that date. Each of these facts, readings
on a logarithmic scale, has a log-odds of failing soon from the months before a cut-off
date. A drive's risk follows from the mean log-odds of its facts, so drives whose files
name many attributes and few are comparable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.functions.dates import month_start
from drivestat.operators.smart import attribute_names, dealt_by_drive, reading


def _scaled(value: Column) -> Column:
    """Steps of a factor of two, as text."""
    return F.floor(F.log2(value + 1)).cast("string")


def monthly_facts(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Per drive and month: ``month, serial_number, as_of`` (its first date listed) and
    ``facts``, an array of name and value.

    ``lines`` has valid lines with ``date, serial_number, model, smart_fields, header``.
    Of several lines on a drive's first date the smallest counts. Finding it sorts the
    lines of a task, so they are first dealt by drive, a bounded number to each task (see
    :func:`drivestat.operators.smart.dealt_by_drive`).
    """
    first = F.min(F.struct("date", "model", "header", "smart_fields"))
    months = dealt_by_drive(lines, n_lines).groupBy(month_start("date").alias("month"), "serial_number").agg(first.alias("line"))
    start = months.groupBy("serial_number").agg(F.min("line.date").alias("start"))
    readings = F.transform(
        F.coalesce(attribute_names(F.col("line.header")), F.array().cast("array<string>")),
        lambda name, place: F.struct(
            F.concat(F.lit("smart "), name).alias("name"),
            _scaled(reading(F.get(F.col("line.smart_fields"), place))).alias("value"),
        ),
    )
    own = F.array(
        F.struct(F.lit("model").alias("name"), F.col("line.model").alias("value")),
        F.struct(F.lit("service").alias("name"), _scaled(F.datediff("line.date", "start")).alias("value")),
    )
    return months.join(start, "serial_number").select(
        "month", "serial_number", F.col("line.date").alias("as_of"),
        F.filter(F.concat(own, readings), lambda fact: fact["value"].isNotNull()).alias("facts"),
    )


def with_outcomes(facts: DataFrame, failures: DataFrame, within_days: int = 30) -> DataFrame:
    """Adds ``fails_soon`` to the months in which a drive has not failed yet.

    ``failures`` has the first failure of each drive that fails.
    """
    fails_on = F.col("failed_on")
    rows = facts.join(failures, "serial_number", "left").filter(fails_on.isNull() | (F.col("as_of") < fails_on))
    soon = F.coalesce(fails_on <= F.date_add("as_of", within_days), F.lit(False))
    return rows.withColumn("fails_soon", soon).drop("failed_on")


def learned_odds(rows: DataFrame, start: dt.date, within_days: int = 30, prior_rows: float = 200.0) -> DataFrame:
    """``fact, odds, share``: each fact's log-odds beyond that of all drives, of whom
    ``share`` fail soon.

    Only months whose outcome is known before ``start`` are learned from. A log-odds is
    drawn towards zero as if ``prior_rows`` more drives had the fact. There is one row
    for each model and each step of an attribute.
    """
    past = rows.filter(F.date_add("as_of", within_days) < F.lit(start))
    n, n_failed = past.agg(F.count(F.lit(1)), F.count_if("fails_soon")).first()
    share = (n_failed + 1) / (n + 2)
    known = (
        past.select("fails_soon", F.explode("facts").alias("fact"))
        .groupBy("fact")
        .agg(F.count_if("fails_soon").alias("failed"), F.count(F.lit(1)).alias("n"))
    )
    failed = F.col("failed") + prior_rows * share
    working = F.col("n") - F.col("failed") + prior_rows * (1 - share)
    odds = F.log(failed / working) - F.log(F.lit(share / (1 - share)))
    return known.select("fact", odds.alias("odds"), F.lit(share).alias("share"))


def failure_forecast(rows: DataFrame, odds: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each drive's risk in the months from ``start`` to before ``end``:
    ``month, serial_number, as_of, fails_soon, risk``.

    A fact never met before says nothing. Without anything learned every risk is one
    half. ``odds`` should be stored, so that Spark knows how small it is.
    """
    overall = odds.select("share").first()
    share = overall["share"] if overall else 0.5
    rated = rows.filter(F.col("month").between(F.lit(start), F.date_sub(F.lit(end), 1)))
    key = ["month", "serial_number", "as_of", "fails_soon"]
    evidence = (
        rated.select(*key, F.explode("facts").alias("fact"))
        .join(odds.select("fact", "odds"), "fact", "left")
        .groupBy(*key)
        .agg(F.avg(F.coalesce("odds", F.lit(0.0))).alias("evidence"))
    )
    return evidence.select(*key, (1 / (1 + F.exp(-F.col("evidence")) * (1 - share) / share)).alias("risk"))
