"""Reports over the cleaned rows.

Each report is one ``groupBy``: partial aggregation runs in the scan stage and
only one row per group and task crosses the shuffle, so the exchange is tiny
whatever the row count. Groups without rows are absent, never filled with 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestat.functions.brand import brand_of
from drivestat.operators import cleaning
from drivestat.schemas import BRAND_RULES, DEFAULT_BRAND, FILE_KEY

# Years a yearly report can hold with the default ingest window.
REPORT_YEARS = (2019, 2020, 2021, 2022, 2023)


def extract_year(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with ``year``, the calendar year of ``date``."""
    return cleaned.select("date", "model", "failure", F.year("date").cast("int").alias("year"))


def with_brand(
    rows: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """Adds ``brand`` from ``model`` by the ordered prefix rules."""
    return rows.withColumn("brand", brand_of("model", rules, default))


def classify_brand(
    models: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """One row per distinct non-NULL model text with its brand."""
    distinct = models.select("model").filter(F.col("model").isNotNull()).distinct()
    return distinct.select("model", brand_of("model", rules, default).alias("brand"))


def daily_summary(cleaned: DataFrame) -> DataFrame:
    """Per date: cleaned rows (not distinct drives) and their failures."""
    return cleaned.groupBy("date").agg(
        F.count(F.lit(1)).alias("drive_count"),
        F.sum("failure").cast("bigint").alias("drive_failures"),
    )


def yearly_brand_summary(
    cleaned: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """Per calendar year and brand: the sum of failures (0 when none)."""
    branded = cleaned.select(
        F.year("date").cast("int").alias("year"),
        brand_of("model", rules, default).alias("brand"),
        "failure",
    )
    return branded.groupBy("year", "brand").agg(
        F.sum("failure").cast("bigint").alias("drive_failures")
    )


def yearly_brand_models(
    cleaned: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """The yearly report plus ``models``: the group's distinct model texts,
    sorted by code point and joined with ``', '``.

    Model texts are first reduced to one row per ``(year, brand, model)``
    with its failure sum, so the sets collected per group hold distinct
    texts only and the failure sums stay exact.
    """
    per_model = (
        cleaned.select(
            F.year("date").cast("int").alias("year"),
            brand_of("model", rules, default).alias("brand"),
            "model",
            "failure",
        )
        .groupBy("year", "brand", "model")
        .agg(F.sum("failure").alias("failures"))
    )
    return per_model.groupBy("year", "brand").agg(
        F.sum("failures").cast("bigint").alias("drive_failures"),
        F.concat_ws(", ", F.array_sort(F.collect_list("model"))).alias("models"),
    )


def yearly_brand_pivot(yearly: DataFrame, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """One row per brand: a failures column per year (NULL when that row is
    absent) and the total over the years present.

    The years are given, so the pivot is one aggregate with a conditional
    column per year: no extra job to find the values and no join for totals.
    """
    columns = [
        F.max(F.when(F.col("year") == y, F.col("drive_failures"))).cast("bigint").alias(f"y{y}")
        for y in years
    ]
    total = F.sum("drive_failures").cast("bigint").alias("total")
    return yearly.groupBy("brand").agg(*columns, total)


def daily_brand_summary(
    cleaned: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """Per date and brand: cleaned rows and their failures."""
    branded = cleaned.select("date", brand_of("model", rules, default).alias("brand"), "failure")
    return branded.groupBy("date", "brand").agg(
        F.count(F.lit(1)).alias("drive_count"),
        F.sum("failure").cast("bigint").alias("drive_failures"),
    )


def report_preview(report: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the smallest keys, in key order (a top-n: each
    task keeps only its own first ``n`` rows)."""
    return report.orderBy(*[F.col(k).asc() for k in keys]).limit(n)


def site_of(archive: Column | str) -> Column:
    """The site in an archive's name: its fourth part (``data_Q3_2021_s041.zip`` is of
    ``s041``), NULL if it has none."""
    return F.get(F.split(F.regexp_replace(archive, r"\.zip\z", ""), "_"), F.lit(3))


def site_daily_summary(raw: DataFrame) -> DataFrame:
    """Per date and site: cleaned rows, their failures, and the failed share.

    Rows are de-duplicated within a site.
    """
    sited = raw.select(site_of("archive").alias("site"), *cleaning.CLEANING_COLUMNS)
    valid = cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(sited))
    counts = valid.distinct().groupBy("date", "site").agg(
        F.count(F.lit(1)).alias("drive_count"),
        F.sum("failure").cast("bigint").alias("drive_failures"),
    )
    return counts.withColumn("failure_share", F.col("drive_failures") / F.col("drive_count"))


def annual_failure_rates(
    valid: DataFrame,
    rules: Sequence[tuple[str, str]] = BRAND_RULES,
    default: str = DEFAULT_BRAND,
) -> DataFrame:
    """Per year and model: drive-days, failed drives, and failures per 100
    drives that run a whole year.

    A drive fails once, on the first date with a failure flag, under every model
    text flagged on that date. Only flagged rows, a small part of all, are
    ordered per drive.
    """
    key = [F.year("date").cast("int").alias("year"), "model"]
    days = valid.select("date", "serial_number", "model").distinct()
    days = days.groupBy(*key).agg(F.count(F.lit(1)).alias("drive_days"))
    failed = valid.filter(F.col("failure") == 1).select("date", "serial_number", "model").distinct()
    place = F.rank().over(Window.partitionBy("serial_number").orderBy("date"))
    first = failed.withColumn("place", place).filter(F.col("place") == 1)
    failures = first.groupBy(*key).agg(F.count(F.lit(1)).alias("failures"))
    counts = days.join(failures, ["year", "model"], "left").fillna(0, ["failures"])
    return counts.select(
        "year", "model", brand_of("model", rules, default).alias("brand"), "drive_days", "failures",
        (F.lit(36500.0) * F.col("failures") / F.col("drive_days")).alias("failure_rate"),
    )


def daily_updates(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The dates whose daily counts changed with each quarter's arriving files,
    and their new counts: ``batch_start, date, drive_count, drive_failures``.

    ``arrivals`` has one row per file with ``arrived_at``. A cleaned row counts
    from the first quarter (UTC) that brought it, so copies that arrive later
    change nothing, and the counts of a quarter are running sums over its date.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    quarters = arrivals.select(*FILE_KEY, F.trunc(day, "quarter").alias("batch_start"))
    rows = cleaning.failure_domain_filter(cleaning.drop_incomplete_rows(raw)).join(quarters, list(FILE_KEY))
    new = rows.groupBy(*cleaning.CLEANING_COLUMNS).agg(F.min("batch_start").alias("batch_start"))
    grown = new.groupBy("batch_start", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("failure").alias("failed"))
    so_far = Window.partitionBy("date").orderBy("batch_start")
    return grown.select(
        "batch_start", "date",
        F.sum("n").over(so_far).alias("drive_count"),
        F.sum("failed").over(so_far).cast("bigint").alias("drive_failures"),
    )
