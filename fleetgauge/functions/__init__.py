"""Row-level and aggregate column expressions shared across jobs."""
