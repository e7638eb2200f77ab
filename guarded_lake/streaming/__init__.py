"""Streaming jobs that process files as they arrive.

The jobs accept arbitrarily late data, so their state can't expire. State is kept in regular encrypted tables,
which are pruned by period, shared by all executors and covered by purges. All micro-batch output is keyed by
batch id, so a batch replayed after a restart overwrites its own output.
"""
