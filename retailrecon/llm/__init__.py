"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin ``*_job(spark, data_dir)`` that applies it to its whole table.
"""
