"""drivestat: drive-fleet status analytics on Spark.

Daily drive-status CSV snapshots (usually packed in quarterly ZIP archives) are
listed, parsed, validated file by file, stored as a raw table, cleaned and
de-duplicated into a cleaned table, and summarised into two reports: drives and
failures per day, and failures per calendar year and drive brand.

Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the whole
chain and the work runs on executors. Input and output locations are always
arguments; the caller owns the ``SparkSession``.

Layout:

``functions``  column expressions (file dates, failure parsing, brand rules)
``sources``    readers: ZIP archives, extracted CSV folders, line tables, JDBC
``operators``  discovery, validation, cleaning, periods, reports, audits
``plans``      stored tables, the ingest job and the whole analysis run
``streaming``  arrival-driven ingest with an always-current daily report
"""

__version__ = "0.1.0"
