"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
thin job taking ``(spark, tables_dir)`` that applies it to a whole table.
"""
