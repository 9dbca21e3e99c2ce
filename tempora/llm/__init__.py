"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`tempora.llm.jobs` applies
them to stored tables.
"""
