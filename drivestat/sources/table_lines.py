"""Lines from a table that already holds one row per CSV data line.

Such a table keeps the unquoted text of fields 0, 1, 2, 3 and 4 in columns
``date_field, serial_number, model, capacity_bytes, failure`` and the rest in
the array ``smart_fields``. An empty field is ``''``; NULL means the line ended
before that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivestat.functions.text import empty_to_null

_LEADING_FIELDS = ("date_field", "serial_number", "model", "capacity_bytes", "failure")


def field_count() -> F.Column:
    """Number of fields on the line: the leading present fields, plus the
    trailing array when all five leading fields are present."""
    count = F.lit(0)
    present = F.lit(True)
    for name in _LEADING_FIELDS:
        present = present & F.col(name).isNotNull()
        count = count + F.when(present, 1).otherwise(0)
    extra = F.when(present, F.coalesce(F.size("smart_fields"), F.lit(0))).otherwise(0)
    return (count + extra).cast("int")


def lines_from_table(line_rows: DataFrame) -> DataFrame:
    """Normalise a line table to the lines shape of the package.

    Texts become NULL when empty, as a CSV reader gives them. A line is short
    when its failure field is NULL: ``has_failure`` keeps the difference
    between an empty and an absent failure. ``n_fields`` counts the fields the
    line would have as CSV, where the first NULL ends it.
    """
    return line_rows.select(
        "archive",
        "file_path",
        empty_to_null("date_field").alias("date_field"),
        empty_to_null("serial_number").alias("serial_number"),
        empty_to_null("model").alias("model"),
        empty_to_null("failure").alias("failure_text"),
        field_count().alias("n_fields"),
        F.col("failure").isNotNull().alias("has_failure"),
    )
