"""What a re-issued or backup archive holds other than its original."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivestat.schemas import FILE_KEY

_IN_COPY, _IN_ORIGINAL = 1, 2


def original_of(archive: Column | str) -> Column:
    """The archive that one named like a copy stands for: ``backup/a_fix.zip``,
    ``backup/a.zip`` and ``a_fix.zip`` stand for ``a.zip``, any other for itself."""
    return F.regexp_replace(F.regexp_replace(archive, "^backup/", ""), r"_fix\.zip\z", ".zip")


def copied_members(members: DataFrame) -> DataFrame:
    """Which files to compare: ``archive, file_path`` (a file whose lines are read),
    ``copy`` (the copied member that they are held against) and ``side``.

    A copied member and its originals have the same path below their archive's own
    folder. Copied members without an original are left out. There are a few rows for
    each copied file.
    """
    inner = F.when(F.contains("file_path", F.lit("/")), F.regexp_replace("file_path", "^[^/]*/", "")).otherwise(F.col("file_path"))
    named = members.select(*FILE_KEY, original_of("archive").alias("original"), inner.alias("inner"))
    is_copy = F.col("archive") != F.col("original")
    file = F.struct(*FILE_KEY)
    copies = named.filter(is_copy).select("original", "inner", file.alias("copy"))
    originals = named.filter(~is_copy).select("original", "inner", *FILE_KEY)
    pairs = copies.join(originals, ["original", "inner"])
    return pairs.select(*FILE_KEY, "copy", F.lit(_IN_ORIGINAL).alias("side")).union(
        pairs.select("copy.archive", "copy.file_path", "copy", F.lit(_IN_COPY)).distinct()
    )


def copy_differences(lines: DataFrame, compared: DataFrame) -> DataFrame:
    """The distinct lines found only in a copied member or only in its originals:
    ``archive, file_path, serial_number, model, failure, found_in``.

    ``lines`` has the three fields as stored; a missing field equals a missing one, not an
    empty one, and repeats do not matter. Only lines of the files in ``compared`` are
    shuffled, each once for every copy. Store ``compared`` so that Spark knows its size.
    """
    fields = ["serial_number", "model", "failure"]
    held = lines.join(compared, list(FILE_KEY)).groupBy("copy", *fields).agg(F.bit_or("side").alias("sides"))
    return held.filter(F.col("sides") != (_IN_COPY | _IN_ORIGINAL)).select(
        "copy.archive", "copy.file_path", *fields,
        F.when(F.col("sides") == _IN_COPY, "copy").otherwise("original").alias("found_in"),
    )
