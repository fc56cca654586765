"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of texts, conversations or vectors; `jobs`
applies them to a folder of Parquet tables.
"""
