"""Masked language modelling and passage retrieval over a document corpus."""
