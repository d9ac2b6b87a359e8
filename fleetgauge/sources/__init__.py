"""Storage layer: input tables, date-partitioned tables, report files and shared scratch space."""
