"""Operators that prepare text corpora for language-model training.

Nothing else in ``dutytrace`` imports this package. Each module holds one operator
with its own interface; ``jobs`` applies them to the tables of a corpus folder.
"""
