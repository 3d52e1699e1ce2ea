"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its general interface, and ``jobs`` applies them to
a folder of tables. Nothing outside this package depends on it.
"""
