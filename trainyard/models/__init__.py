"""Model training and inference. Training rows stay on the executors; only weights are collected.

A DataFrame of examples has a ``features`` column (array of doubles) and a numeric ``label``.
"""
