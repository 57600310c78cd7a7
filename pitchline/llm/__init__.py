"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the query that applies it
to a folder of tables.  Work is dealt out by Spark; what a task holds at once
is bounded by an Arrow batch or a stated block size.
"""
