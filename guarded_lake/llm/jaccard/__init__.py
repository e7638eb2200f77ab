"""Exact Jaccard similarity join on word shingles.

`shingles` builds the shingle sets. `screen` and `contest` prune sets that can't match, `routing` partitions the
remaining candidates into shards, and `divide_skip` searches each shard. `join` orchestrates these steps.
"""
