"""Structured Streaming versions of the continuous back-office jobs."""
