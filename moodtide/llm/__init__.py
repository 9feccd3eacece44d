"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. Columns that an operator does not
name are ignored, nulls in text count as empty text, and empty tables give
empty results of the same columns.
"""
