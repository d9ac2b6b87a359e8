"""Defaults shared across jobs. Each can be overridden through job parameters."""

from datetime import date

# Seed for all sampling, splits and random scores, so that runs are reproducible.
SEED = 1234

# The rollout that separates the baseline regime from the drift regime: its start date, and that
# date's zero-based index among the days with traffic.
CUTOVER_DATE = date(2026, 2, 10)
CUTOVER_DAY_INDEX = 40

# Fraction of days, earliest first, used as the drift baseline.
BASELINE_FRACTION = 0.4

# Sample sizes: traces for detector training and testing, and responses per day for drift monitoring.
EVAL_SAMPLE_SIZE = 200_000
DRIFT_SAMPLE_PER_DAY = 3_000

# Fraction of labelled traces held out for testing.
TEST_FRACTION = 0.3
