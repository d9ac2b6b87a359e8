"""Data quality checks to run on a trace table before reporting on it."""
