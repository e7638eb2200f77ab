"""Incremental table updates from batches of deliveries. Applying a batch is idempotent."""
