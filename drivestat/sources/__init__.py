"""Readers that turn stored drive-status data into DataFrames.

Every reader yields the same two shapes, so the rest of the package does not
care where the data came from:

* members: ``(archive, file_path)``, one row per archive member or file;
* lines: ``drivestat.schemas.LINES_SCHEMA``, one row per CSV data line.
"""
