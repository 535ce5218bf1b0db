"""Schemas, default settings and column names shared by the whole package."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Ingest window: files dated outside it are not read. Both ends are included.
DEFAULT_WINDOW_START = _dt.date(2019, 1, 1)
DEFAULT_WINDOW_END = _dt.date(2023, 9, 30)

# Longest serial number or model text a raw row may hold (characters).
MAX_TEXT_LENGTH = 255

# Brand rules: model-text prefix and the brand it means, tried in this order;
# the first prefix that starts the model text wins, case-sensitive and untrimmed.
BRAND_RULES: tuple[tuple[str, str], ...] = (
    ("CT", "Crucial"),
    ("DELLBOSS", "Dell BOSS"),
    ("HGST", "HGST"),
    ("Seagate", "Seagate"),
    ("ST", "Seagate"),
    ("TOSHIBA", "Toshiba"),
    ("WDC", "Western Digital"),
)
# Brand of a model text that matches no rule.
DEFAULT_BRAND = "Others"

# Folder name that archive tools add for resource forks; its members are junk.
JUNK_FOLDER = "__MACOSX"

# Report kinds a run can produce, and the prefix of each report folder name.
REPORT_KINDS = ("daily", "yearly")
REPORT_FOLDER_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S"

# Keys that identify one CSV member: the archive (or folder) and its path inside.
FILE_KEY = ("archive", "file_path")

# One parsed data line of a CSV member. Texts are NULL when the field is empty
# or absent; has_failure tells the two apart for the failure field (false on a
# short line), and n_fields counts the fields on the line when it is known.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("date_field", T.StringType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure_text", T.StringType(), True),
        T.StructField("n_fields", T.IntegerType(), True),
        T.StructField("has_failure", T.BooleanType(), False),
    ]
)

# One member of an archive or folder tree.
MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure", T.IntegerType(), True),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure", T.LongType(), True),
    ]
)

INTERVALS_SCHEMA = T.StructType(
    [
        T.StructField("start_date", T.DateType(), False),
        T.StructField("end_date", T.DateType(), False),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("drive_count", T.LongType(), False),
        T.StructField("drive_failures", T.LongType(), True),
    ]
)

YEARLY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("brand", T.StringType(), False),
        T.StructField("drive_failures", T.LongType(), True),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), False),
        T.StructField("file_path", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
    ]
)

# Reasons a whole file is rejected.
REASON_SHORT_LINE = "short_line"
REASON_BAD_FAILURE = "bad_failure"
REASON_TOO_LONG = "too_long"
REASON_BAD_NAME = "bad_file_name"
