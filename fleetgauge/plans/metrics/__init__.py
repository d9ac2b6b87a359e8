"""Operational metrics: volume, spend, latency, failures and the quality scorecard."""
