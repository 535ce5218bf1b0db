"""SMART readings: which attribute a field holds, and what warns of a failure.

The fields after the fifth are named by the header of their own file, so the same
place can hold different attributes in two files. Attributes are numbered once; a
drive's day is then two bit masks (which attributes have a reading, which are above
zero), which copies of a line leave unchanged and which combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestat.operators.lifetimes import first_failures
from drivestat.schemas import FILE_KEY

#: Fields before the first SMART field.
LEADING_FIELDS = 5
#: Attributes in one mask.
_BITS = 63
#: Lines that a task gets where they are dealt by drive, about.
TASK_LINES = 200_000


def attribute_names(header: Column) -> Column:
    """The names of the SMART fields in order; NULL without a header."""
    names = F.split(header, ",")
    return F.slice(names, F.lit(LEADING_FIELDS + 1), F.size(names))


def reading(text: Column) -> Column:
    """A field's value if it is only digits and fits 64 bits, else NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def numbered_attributes(headers: DataFrame) -> DataFrame:
    """``attribute, number``: every non-empty name in ``headers``, numbered from 0 in
    order. There is one row for each name, however many files there are."""
    names = headers.select(F.explode(attribute_names(F.col("header"))).alias("attribute")).distinct()
    place = F.row_number().over(Window.orderBy("attribute")) - 1
    return names.filter(F.col("attribute") != "").select("attribute", place.alias("number"))


def file_fields(headers: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per file, ``fields``: the place of each named SMART field and its attribute's
    number. Files without such a field are left out."""
    layouts = headers.select("header").distinct()
    named = layouts.select("header", F.posexplode(attribute_names(F.col("header"))).alias("place", "attribute"))
    numbered = named.join(attributes, "attribute").groupBy("header").agg(
        F.collect_list(F.struct("place", "number")).alias("fields")
    )
    return headers.select(*FILE_KEY, "header").join(numbered, "header").select(*FILE_KEY, "fields")


def _readings() -> Column:
    """The readings of a line joined with its file's ``fields``: number and value."""
    return F.filter(
        F.transform("fields", lambda f: F.struct(
            f["number"].alias("number"), reading(F.get(F.col("smart_fields"), f["place"])).alias("value")
        )),
        lambda r: r["value"].isNotNull(),
    )


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (number % _BITS).cast("int"))


def _by_group(fields: DataFrame) -> DataFrame:
    """Per file and group of attributes, ``fields``: the place and the bit of each."""

    def group(f: Column) -> Column:
        return F.floor(f["number"] / _BITS)

    split = fields.select(*FILE_KEY, "fields", F.explode(F.array_distinct(F.transform("fields", group))).alias("group"))
    held = F.filter("fields", lambda f: group(f) == F.col("group"))
    bits = F.transform(held, lambda f: F.struct(f["place"].alias("place"), _bit(f["number"]).alias("bit")))
    return split.select(*FILE_KEY, "group", bits.alias("fields"))


def _masks() -> Column:
    """The bits of a line's readings (``held``) and of those above zero (``above_zero``)."""
    nothing = F.lit(0).cast("long")
    read = F.transform("fields", lambda f: F.struct(
        f["bit"].alias("bit"), reading(F.get(F.col("smart_fields"), f["place"])).alias("value")
    ))
    return F.aggregate(
        read,
        F.struct(nothing.alias("held"), nothing.alias("above_zero")),
        lambda masks, r: F.struct(
            masks["held"].bitwiseOR(F.when(r["value"].isNotNull(), r["bit"]).otherwise(nothing)).alias("held"),
            masks["above_zero"].bitwiseOR(F.when(r["value"] > 0, r["bit"]).otherwise(nothing)).alias("above_zero"),
        ),
    )


def _has(mask: Column | str, bit: Column) -> Column:
    return F.col(mask).bitwiseAND(_bit(bit)) != 0


def failure_signs(lines: DataFrame, fields: DataFrame, attributes: DataFrame, days_before: int = 30) -> DataFrame:
    """Per attribute: on how many drive-days it has a reading and one above zero, in
    the last ``days_before`` days up to a drive's first failure and otherwise.

    ``lines`` has the valid lines with their file, ``date`` and ``smart_fields``.
    ``lift`` says how much more common a reading above zero is before a failure.
    Days after a drive's first failure are left out.
    """
    days = (
        lines.join(_by_group(fields), list(FILE_KEY))
        .select("date", "serial_number", "group", _masks().alias("masks"))
        .groupBy("date", "serial_number", "group")
        .agg(F.bit_or("masks.held").alias("held"), F.bit_or("masks.above_zero").alias("above_zero"))
    )
    until = days.join(first_failures(lines), "serial_number", "left").filter(
        F.col("failed_on").isNull() | (F.col("date") <= F.col("failed_on"))
    )
    soon = F.coalesce(F.col("date") > F.date_sub("failed_on", days_before), F.lit(False))
    # Most days have one of few masks, so the days of each are counted before it is split.
    masks = until.groupBy("group", "held", "above_zero", soon.alias("soon")).agg(F.count(F.lit(1)).alias("n"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda b: _has("held", b))

    def days_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = (
        masks.select("group", "above_zero", "soon", "n", F.explode(bits).alias("bit"))
        .select((F.col("group") * _BITS + F.col("bit")).alias("number"), "soon", "n", _has("above_zero", F.col("bit")).alias("nonzero"))
        .groupBy("number")
        .agg(
            days_where(F.col("soon")).alias("soon_days"),
            days_where(F.col("soon") & F.col("nonzero")).alias("soon_nonzero"),
            days_where(~F.col("soon")).alias("other_days"),
            days_where(~F.col("soon") & F.col("nonzero")).alias("other_nonzero"),
        )
    )
    share = F.try_divide("soon_nonzero", "soon_days"), F.try_divide("other_nonzero", "other_days")
    return counts.join(attributes, "number").select(
        "attribute", "soon_days", "soon_nonzero", "other_days", "other_nonzero", F.try_divide(*share).alias("lift")
    )


def dealt_by_drive(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Lines dealt over tasks by their drive, about ``TASK_LINES`` to each or fewer.

    ``n_lines`` is their number, or one above it that is cheaper to find.
    """
    n_lines = lines.count() if n_lines is None else n_lines
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-n_lines // TASK_LINES))
    return lines.repartition(tasks, "serial_number")


def value_history(lines: DataFrame, fields: DataFrame, attributes: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Each drive's readings as runs of days with the same value: ``serial_number,
    attribute, first_date, last_date, value, readings``.

    Of several readings on a date the greatest counts; dates without one do not end a run.
    Lines are shuffled once, as they are, by drive (see :func:`dealt_by_drive`), and split
    into attributes only there.
    """
    held = lines.join(fields, list(FILE_KEY)).select("serial_number", "date", _readings().alias("read"))
    days = (
        dealt_by_drive(held, n_lines)
        .select("serial_number", "date", F.inline("read"))
        .groupBy("serial_number", "number", "date")
        .agg(F.max("value").alias("value"))
    )
    in_order = Window.partitionBy("serial_number", "number").orderBy("date")
    starts = ~F.col("value").eqNullSafe(F.lag("value").over(in_order))
    runs = (
        days.withColumn("starts", starts.cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("serial_number", "number", "run")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"),
            F.first("value").alias("value"), F.count(F.lit(1)).alias("readings"),
        )
    )
    return runs.join(attributes, "number").select("serial_number", "attribute", "first_date", "last_date", "value", "readings")
