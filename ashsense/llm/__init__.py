"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a DataFrame-in, DataFrame-out function with its
own options, and a ``*_job(spark, folder)`` function that applies it to a whole
table of a folder of Parquet tables.
"""
