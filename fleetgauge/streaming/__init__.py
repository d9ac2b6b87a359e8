"""Structured Streaming jobs. Their results do not depend on batch sizes, batch order or restarts."""
