"""DataFrame operators of the drive-status job.

``discovery``   which members are read, their dates, and their order
``validation``  failure parsing, whole-file rejection and the raw rows
``cleaning``    projection, completeness, flag domain and de-duplication
``periods``     date extent and month intervals
``reports``     daily, yearly and brand reports
``audit``       counts and data-quality findings as tables
"""
