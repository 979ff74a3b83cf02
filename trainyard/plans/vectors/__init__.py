"""Similarity search and transformations for feature vectors."""
