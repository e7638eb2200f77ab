"""Identity resolution: find patient ids that belong to the same person."""
