"""Operators that prepare text corpora for training language models.

Each module holds one operator that works on any DataFrame with an id and a text
column; ``queries`` applies them to the corpus tables. Nothing else in the
library imports this subpackage.
"""
