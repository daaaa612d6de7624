"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames.  Text work runs on Arrow
batches inside Spark tasks, in slices of bounded size; whole texts are always
used.  ``jobs`` applies the operators to a folder of tables.
"""
