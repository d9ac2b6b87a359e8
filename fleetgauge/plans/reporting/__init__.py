"""End-to-end reporting jobs: the full report for a trace store and the tables that back dashboards."""
