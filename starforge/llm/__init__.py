"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Where an operator runs
Python inside tasks, executors need the library too (``--py-files``).
"""
