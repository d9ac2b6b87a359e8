"""Hallucination detection: features, training, releases and scorer evaluation against labels."""
