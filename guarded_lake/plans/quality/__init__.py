"""Data quality beyond null checks: profiling, conflicts, referential integrity, plausibility and late-arriving rows."""
