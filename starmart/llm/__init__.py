"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to the
tables ``documents`` and ``pages`` of one folder.
"""
