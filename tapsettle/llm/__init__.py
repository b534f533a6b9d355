"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to
a whole table: near and exact duplicates, main text of web pages, nearest
neighbours, toxicity, licence and secret scans, token encoding and counting,
and mixing sources to target weights.
"""
