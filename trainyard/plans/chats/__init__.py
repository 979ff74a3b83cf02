"""Prompt and reply reconstruction from chat logs."""
