"""Privacy-preserving data releases for use outside the lake."""
