"""Trace store ingestion and maintenance: landing, corrections, late-arriving labels, layouts, tiering and cubes."""
