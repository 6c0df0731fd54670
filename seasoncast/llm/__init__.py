"""Operators that prepare text corpora for training language models.

Every module holds one operator: functions from DataFrames to a DataFrame, and
a query ``(spark, root)`` that applies it to the tables stored under ``root``.
"""
