"""Operators that prepare text corpora for language-model training.

Every operator is a function over DataFrames with its own module; ``corpus_jobs``
applies them, with production parameters, to a folder of Parquet tables.
"""
