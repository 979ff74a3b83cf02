"""Corpus preparation for language-model training: filtering, deduplication and tokenisation.

Operators select only the columns they need, so extra input columns never cause name collisions.
Unless documented otherwise, rows with a null id are dropped, and rows that share an id are treated
as duplicates of one row and each get the same result.
"""
