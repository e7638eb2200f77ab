"""Aggregate data marts that contain no patient identifiers."""
