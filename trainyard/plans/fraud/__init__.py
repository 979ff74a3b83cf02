"""Fraud detection for card payments."""
