"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames over whole tables.  The thin
reports over a table folder are in :mod:`surgelens.llm.reports`.
"""
