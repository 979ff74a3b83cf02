"""Tests for the corpus operators. All texts, URLs and corrupted inputs are synthetic."""
