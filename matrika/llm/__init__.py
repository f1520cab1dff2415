"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a ``run_*``
entry point over a tables folder. Nothing outside this package imports it.
"""
