"""Sentiment analysis of product reviews."""
