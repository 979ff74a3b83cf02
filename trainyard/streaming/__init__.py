"""Structured Streaming jobs that serve live requests.

Each job watches a directory for new request files and stores its checkpoint next to its output.
When restarted with the same output directory, it resumes from that checkpoint.
"""
