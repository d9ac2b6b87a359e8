"""Drift detection for numeric metrics, topics, text and embeddings, with the earliest days as the baseline."""
