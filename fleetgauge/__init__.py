"""Compute cost, latency, drift and response quality metrics from the traces of an LLM fleet."""

__version__ = "0.1.0"
