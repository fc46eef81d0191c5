"""Structured Streaming entry points: the change feed published through the audit gate."""
