"""Preparing large text corpora for training language models, as Spark jobs.

Each module holds one operator: a general function over DataFrames, and a
query that applies it to the tables of a folder.
"""
