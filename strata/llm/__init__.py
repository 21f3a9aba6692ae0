"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with its parameters, and
a thin query function of ``(spark, folder)`` that applies it to a whole table with production
settings. Nothing else in the library imports this package.
"""
