"""Detect leaked identifiers. Reports contain locations and counts, never the leaked values."""
