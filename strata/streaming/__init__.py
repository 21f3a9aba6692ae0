"""Structured Streaming versions of the landing, staging and loading steps, each with its own checkpoint."""
