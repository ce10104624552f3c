"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to a folder of source tables.  Functions that run in Python workers live in
these modules, so the package must be importable on the executors.
"""
