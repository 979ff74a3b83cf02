"""Test suite for trainyard."""
