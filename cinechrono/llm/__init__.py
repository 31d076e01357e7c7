"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, where it is run as
a job of its own, a function of (spark, folder of tables) over ``documents``.
"""
