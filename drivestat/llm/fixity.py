"""Locates damage in copies of a web archive without comparing every record.

Each record of an archive file is hashed. Records are then gathered by ordered
offset ranges: the hashes in a range give the range's hash, ranges give the hash
of the next wider range, up to one root a file. Two copies of a file are equal
if their roots are. Where they differ, only the ranges below a differing one are
compared, down to the records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivestat.session import checkpoint_dir

#: Bytes covered by the narrowest ranges, and how many ranges make the next wider one.
NARROWEST = 1 << 18
FANOUT = 32


def warc_records(pages: DataFrame, pages_per_file: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as the records of WARC files: archive, offset and record.

    Pages are filed by ranges of page_id, so no file outgrows one task. A
    record is its header, the page and two line ends; offsets count the bytes
    before it in its file. Null texts are empty. Equal ids follow each other in
    the order of their address and content. ``date`` is when the pages were taken;
    a record's own id follows from its page, so that archives can be made again.
    """
    address, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    digits = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), address))
    record_id = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), record_id,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(html, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / pages_per_file), F.lit(-1)).alias("number"),
        "page_id", F.concat(header, html, F.lit("\r\n\r\n")).cast("binary").alias("record"),
    )
    before = Window.partitionBy("number").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(
        F.format_string("pages-%08d.warc", "number").alias("archive"),
        F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long").alias("offset"),
        "record",
    )


def _stated_end(content: bytes, at: int) -> int:
    """Where the record at ``at`` ends by its header; -1 if that cannot be right."""
    head = content.find(b"\r\n\r\n", at)
    if head < 0 or not content.startswith(b"WARC/", at):
        return -1
    for line in content[at:head].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            end = head + 8 + int(value)
            return end if end == len(content) or content.startswith(b"WARC/", end) else -1
    return -1


def _plain_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offsets and records of a WARC file. A record with a damaged header ends where
    the next one starts."""
    at = 0
    while at < len(content):
        end = _stated_end(content, at)
        if end < 0:
            following = content.find(b"\r\n\r\nWARC/", at)
            end = len(content) if following < 0 else following + 4
        yield at, content[at:end]
        at = end


def _gzip_records(content: bytes, step: int = 1 << 16) -> Iterator[tuple[int, bytes]]:
    """Offsets and records of a compressed WARC file, whose records are compressed one
    by one. One that cannot be read is given as stored, up to the next."""
    at = 0
    while at < len(content):
        reader, parts, end = zlib.decompressobj(wbits=31), [], at
        try:
            while not reader.eof and end < len(content):
                parts.append(reader.decompress(content[end : end + step]))
                end = min(end + step, len(content))
            end -= len(reader.unused_data)
        except zlib.error:
            parts = None
        if parts is None or not reader.eof:
            following = content.find(b"\x1f\x8b\x08", at + 1)
            end = len(content) if following < 0 else following
            parts = [content[at:end]]
        yield at, b"".join(parts)
        at = end


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            name = path.rsplit("/", 1)[-1]
            records = _gzip_records(content) if name.endswith(".gz") else _plain_records(content)
            yield pd.DataFrame([(name, *record) for record in records], columns=["archive", "offset", "record"])


def read_warc(spark, path: str) -> DataFrame:
    """Records of WARC files, plain or with each record compressed (``.warc.gz``), one
    file a task (files up to 2 GiB). Damage to a record's header costs that record
    only; offsets count the bytes as stored."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_split, "archive string, offset long, record binary")


def _hash_of(*parts: Column) -> Column:
    """One hash for the ordered children of a range."""
    return F.sha2(F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.struct(*parts))), lambda c: F.concat_ws(":", *[c[n].cast("string") for n in ("at", "hash")]))), 256)


def build_trees(records: DataFrame) -> list[DataFrame]:
    """The tree of every archive, from its records up to its root.

    Each level has archive, at (the record's offset or the number of the range),
    parent (the number of the next wider range) and hash. Levels are stored, so
    records are read once. Repeated offsets within an archive count as given.
    """
    checkpoint_dir(records.sparkSession)
    level = records.select(
        "archive", F.col("offset").alias("at"), F.floor(F.col("offset") / NARROWEST).alias("parent"),
        F.sha2("record", 256).alias("hash"),
    ).checkpoint()
    levels = [level]
    while True:
        level = (
            level.groupBy("archive", F.col("parent").alias("at"))
            .agg(_hash_of(F.col("at"), F.coalesce("hash", F.lit("")).alias("hash")).alias("hash"))
            .select("archive", "at", F.floor(F.col("at") / FANOUT).alias("parent"), "hash")
            .checkpoint()
        )
        levels.append(level)
        if not (level.agg(F.max("at")).first()[0] or 0):
            return levels


def audit_copies(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Records that differ between two copies of the same archives.

    Both tables have archive, offset and record. Returns archive, offset,
    original_hash, copy_hash and damage: ``changed``, ``missing`` (not in the
    copy) or ``added``. Equal copies and empty tables give an empty result.
    """
    trees = build_trees(original), build_trees(copy)
    height = max(map(len, trees))
    for tree in trees:  # the shorter tree's root is also the root of wider ranges
        while len(tree) < height:
            top = tree[-1]
            tree.append(top.groupBy("archive", F.col("parent").alias("at")).agg(_hash_of(F.col("at"), F.col("hash")).alias("hash")).select("archive", "at", F.floor(F.col("at") / FANOUT).alias("parent"), "hash"))
    suspects = None
    for one, other in zip(reversed(trees[0]), reversed(trees[1]), strict=True):
        if suspects is not None:
            one, other = (side.join(suspects, ["archive", "parent"], "left_semi") for side in (one, other))
        sides = [
            side.groupBy("archive", "at").agg(F.array_join(F.sort_array(F.collect_list("hash")), " ").alias(name))
            for side, name in ((one, "original_hash"), (other, "copy_hash"))
        ]
        differing = sides[0].join(sides[1], ["archive", "at"], "full").where(
            ~F.col("original_hash").eqNullSafe(F.col("copy_hash"))
        )
        suspects = differing.select("archive", F.col("at").alias("parent"))
    damage = F.when(F.col("copy_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("at").alias("offset"), "original_hash", "copy_hash", damage.alias("damage"))
