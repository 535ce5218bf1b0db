"""Text-corpus operators for preparing training data on Spark.

Each module holds one operator; ``queries`` applies them to a folder of corpus
tables. Operators take DataFrames with at least ``doc_id`` and ``text`` and
state in their docstrings what they do with nulls, repeats and empty tables.
"""
